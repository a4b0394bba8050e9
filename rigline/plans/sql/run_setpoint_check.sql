SELECT run_id, machine, n_ul, t_drying, median(speed_rpm) AS median_rpm,
    abs(median(speed_rpm) - n_ul) <= n_ul / 20 AS speed_ok,
    min(elapsed_seconds) FILTER (t_drying > 0 AND air_temp_c >= t_drying - 2) AS warmup_seconds,
    CASE WHEN t_drying > 0 THEN max(air_temp_c) >= t_drying - 2 END AS heat_ok
FROM run_readings
WHERE kind = 'rotary' AND complete
GROUP BY run_id, machine, n_ul, t_drying
