WITH steps AS (
    SELECT *, lead(ts) OVER series AS next_ts, lead(temperature_c) OVER series AS next_c
    FROM logger_readings
    WINDOW series AS (PARTITION BY machine, sensor ORDER BY ts)
), grid AS (
    SELECT *, date_trunc('minute', ts) + unnest(range(9)) * INTERVAL 30 SECOND AS grid_ts FROM steps
)
SELECT machine, sensor, ts, temperature_c, false AS interpolated FROM grid WHERE grid_ts = ts
UNION ALL
SELECT machine, sensor, grid_ts,
    temperature_c + (next_c - temperature_c) * epoch(grid_ts - ts) / epoch(next_ts - ts), true
FROM grid
WHERE ts < grid_ts AND grid_ts < next_ts AND next_ts <= ts + INTERVAL 180 SECOND
