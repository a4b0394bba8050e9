SELECT reading_id, machine, ts, air_temp_c, exhaust_temp_c, humidity_pct, speed_rpm, power_kw,
    message, run_id, n_ul, t_drying, t_duration
FROM typed_readings JOIN run_of_instant USING (machine, ts)
