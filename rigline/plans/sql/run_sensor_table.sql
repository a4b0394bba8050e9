WITH recorded AS (
    SELECT run_id, machine, kind, start_time, n_ul, t_drying, t_duration, count(*) AS readings,
        avg(air_temp_c) AS air_temp_c, avg(exhaust_temp_c) AS exhaust_temp_c,
        avg(r.humidity_pct) AS humidity_pct, avg(speed_rpm) AS speed_rpm, avg(power_kw) AS power_kw,
        arg_max(r.humidity_pct, ts) AS final_humidity
    FROM run_readings r
    GROUP BY ALL
), logged AS (
    SELECT run_id, avg(temperature_c) AS logger_temp_c
    FROM logger_readings JOIN run_of_logged_time USING (machine, ts)
    GROUP BY ALL
)
SELECT r.*, logger_temp_c, ir_temp_c, dryness
FROM recorded r
LEFT JOIN logged USING (run_id)
LEFT JOIN run_labels USING (run_id)
LEFT JOIN ir_temperatures i ON i.machine = r.machine
    AND [i.n_ul, i.t_drying, i.t_duration] IS NOT DISTINCT FROM [r.n_ul, r.t_drying, r.t_duration]
