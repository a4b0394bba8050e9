SELECT machine, ts, air_temp_c, exhaust_temp_c, humidity_pct, speed_rpm, power_kw,
    nullif(r.message, '') AS message
FROM typed_readings r
