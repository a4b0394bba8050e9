WITH levels AS (
    SELECT machine, n_ul, t_drying, t_duration, run_id,
        floor(elapsed_seconds / 60)::BIGINT AS elapsed_minute,
        avg(humidity_pct) AS humidity, count(*) AS n
    FROM run_readings
    WHERE complete AND humidity_pct IS NOT NULL
    GROUP BY ALL
)
SELECT machine, n_ul, t_drying, t_duration, elapsed_minute, count(*) AS runs,
    sum(n)::BIGINT AS readings, avg(humidity) AS mean_humidity, min(humidity) AS min_humidity,
    max(humidity) AS max_humidity
FROM levels
GROUP BY ALL
