SELECT machine, sensor, ts, temperature_c
FROM logger_long_series s
WHERE EXISTS (
    SELECT 1 FROM typed_windows w
    WHERE w.machine = s.machine AND s.ts BETWEEN start_time AND end_time)
