WITH silver AS (
    SELECT
        borough,
        count(*) AS silver_rows,
        count(*) - count(inspection_date) AS undated,
        count(*) - count(zip_code) AS without_zip
    FROM inspections
    GROUP BY ALL
),
totals AS (
    SELECT
        silver.*,
        sum(if(gold_table = 'borough', total_inspections, 0))::BIGINT AS borough_total,
        sum(if(year IS NOT NULL, total_inspections, 0))::BIGINT AS monthly_total,
        sum(if(gold_table = 'zip', total_inspections, 0))::BIGINT AS zip_total
    FROM silver LEFT JOIN {{all_summaries}} AS gold ON gold.borough = silver.borough
    GROUP BY ALL
)
SELECT
    *,
    borough_total = silver_rows
        AND monthly_total + undated = silver_rows
        AND zip_total + without_zip = silver_rows AS balanced
FROM totals
