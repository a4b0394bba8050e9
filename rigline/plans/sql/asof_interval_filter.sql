SELECT machine, sensor, ts, temperature_c
FROM logger_long_series JOIN latest_line_of_logged_time USING (machine, ts)
WHERE is_kept
