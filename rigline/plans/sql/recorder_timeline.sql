SELECT machine, row_number() OVER series - 1 AS x, reading_id, ts,
    (epoch_us(ts) - epoch_us(lag(ts) OVER series)) / 1e6 AS step_seconds
FROM recorder_readings
WINDOW series AS (PARTITION BY machine ORDER BY ts NULLS LAST, reading_id)
