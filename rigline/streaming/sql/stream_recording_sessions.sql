WITH flagged AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY machine ORDER BY ts) + INTERVAL 300 SECOND AS is_new
    FROM distinct_readings
    WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY machine ORDER BY ts) AS number
    FROM flagged
)
SELECT machine, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
    max(power_kw) AS peak_kw
FROM numbered
GROUP BY machine, number
