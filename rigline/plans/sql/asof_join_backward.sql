WITH starts AS (
    SELECT * FROM typed_protocol
    WHERE start_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY machine, start_time ORDER BY run_id DESC) = 1
)
SELECT reading_id, r.machine, ts, run_id, start_time, end_time,
    (epoch_us(ts) - epoch_us(start_time)) / 1e6 AS seconds_since_start,
    coalesce(ts <= end_time, false) AS in_run
FROM recorder_readings r ASOF LEFT JOIN starts p ON p.machine = r.machine AND ts >= start_time
