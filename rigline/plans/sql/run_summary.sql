WITH names AS (
    SELECT run_id, machine,
        unnest(['air_temp_c', 'exhaust_temp_c', 'humidity_pct', 'speed_rpm', 'power_kw']) AS channel
    FROM valid_runs
), measured AS (
    SELECT run_id, ts, channel, v
    FROM run_readings
    UNPIVOT (v FOR channel IN (air_temp_c, exhaust_temp_c, humidity_pct, speed_rpm, power_kw))
)
SELECT run_id, channel, machine, count(v) AS n_values, avg(v) AS mean_value, min(v) AS min_value,
    max(v) AS max_value, median(v) AS median_value, stddev_samp(v) AS stddev_value,
    arg_min(v, ts) AS start_value, arg_max(v, ts) AS end_value
FROM names LEFT JOIN measured USING (run_id, channel)
GROUP BY ALL
