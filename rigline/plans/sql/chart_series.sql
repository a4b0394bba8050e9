SELECT machine, row_number() OVER (PARTITION BY machine ORDER BY ts) - 1 AS x, ts,
    sensors[1] AS sensor_a, temperatures[1] AS temperature_a,
    sensors[2] AS sensor_b, temperatures[2] AS temperature_b,
    CASE WHEN x % greatest(count(*) OVER (PARTITION BY machine) // 10, 1) = 0
         THEN strftime(ts, '%Y-%m-%d %H:%M') END AS tick_label
FROM logger_in_runs
