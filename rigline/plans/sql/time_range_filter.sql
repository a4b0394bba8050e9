SELECT reading_id, machine, ts, air_temp_c, exhaust_temp_c, humidity_pct, speed_rpm, power_kw
FROM typed_readings t
WHERE ts >= (SELECT min(start_time) FROM valid_runs r WHERE r.machine = t.machine)
    AND ts <= (SELECT max(end_time) FROM valid_runs r WHERE r.machine = t.machine)
