-- For each recorder time, the run that contains it and started last.
SELECT t.ts, r.* EXCLUDE (src_file, src_row)
FROM (SELECT DISTINCT machine, ts FROM recorder_readings) t
JOIN valid_runs r ON r.machine = t.machine AND t.ts BETWEEN start_time AND end_time
QUALIFY row_number() OVER (PARTITION BY t.machine, t.ts ORDER BY start_time DESC, run_id DESC) = 1
