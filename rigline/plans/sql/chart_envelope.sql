WITH axis AS (
    SELECT *, (row_number() OVER (PARTITION BY machine ORDER BY ts) - 1) * 200
        // count(*) OVER (PARTITION BY machine) AS bucket
    FROM logger_in_runs
), cells AS (
    SELECT machine, bucket, ts, unnest(sensors) AS sensor, unnest(temperatures) AS degrees FROM axis
)
SELECT machine, sensor, bucket, count(*) AS points,
    min(ts) AS first_ts, arg_min(degrees, ts) AS first_temp,
    max(ts) AS last_ts, arg_max(degrees, ts) AS last_temp,
    min(degrees) AS min_temp, max(degrees) AS max_temp
FROM cells
WHERE degrees IS NOT NULL
GROUP BY ALL
