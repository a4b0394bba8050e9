-- For each logged time, the protocol line that started last at or before it.
SELECT t.machine, t.ts, run_id, coalesce(t.ts <= end_time, false) AS is_kept
FROM logged_times t JOIN typed_protocol p ON p.machine = t.machine AND start_time <= t.ts
QUALIFY row_number() OVER (PARTITION BY t.machine, t.ts ORDER BY start_time DESC, run_id DESC) = 1
