SELECT machine, ts, reading_id, src_file, air_temp_c, exhaust_temp_c, humidity_pct, speed_rpm,
    power_kw, message
FROM counted_readings
