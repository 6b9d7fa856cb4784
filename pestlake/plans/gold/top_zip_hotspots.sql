SELECT
    borough,
    (row_number() OVER worst_first)::INT AS hotspot_rank,
    zip_code, total_inspections, failed, treated, infestation_score
FROM {{zip_hotspots}}
WHERE total_inspections >= 10
WINDOW worst_first AS (
    PARTITION BY borough ORDER BY infestation_score DESC, total_inspections DESC, zip_code
)
QUALIFY hotspot_rank <= 10
