WITH visits AS {{numbered_visits}},
counts AS (
    SELECT
        a.borough,
        a.bucket AS from_bucket,
        b.bucket AS to_bucket,
        count(*) AS transitions,
        sum(count(*)) OVER (PARTITION BY a.borough, a.bucket) AS n,
        sum(epoch_us(b.inspection_date) - epoch_us(a.inspection_date)) AS micros
    FROM visits AS a
    JOIN visits AS b
        ON a.latitude = b.latitude AND a.longitude = b.longitude AND b.step = a.step + 1
    GROUP BY a.borough, a.bucket, b.bucket
)
SELECT
    * EXCLUDE (n, micros),
    ((20000 * transitions + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS share,
    micros / 1e6 / 86400 / transitions AS mean_gap_days
FROM counts
