-- The corrected logger readings but for their bias, which takes an iteration.
WITH shifted AS (
    SELECT line_id, machine, sensor, ts AS logged_ts, temperature_c AS logged_temperature_c,
        coalesce(offset_minutes, 0) AS offset_minutes
    FROM logger_readings LEFT JOIN logger_clock_offset USING (machine, src_file, sensor)
), retimed AS (
    SELECT *, logged_ts - offset_minutes * INTERVAL 1 MINUTE AS ts FROM shifted
    QUALIFY row_number() OVER (PARTITION BY machine, sensor, ts ORDER BY line_id) = 1
), holding AS (
    SELECT t.machine, instant, arg_max(run_id, (start_time, run_id)) AS run_id
    FROM (SELECT machine, unnest([ts, logged_ts]) AS instant FROM retimed) t
    JOIN valid_runs r ON r.machine = t.machine AND instant BETWEEN start_time AND end_time
    GROUP BY ALL
)
SELECT l.*, now.run_id, now.run_id IS DISTINCT FROM was.run_id AS run_changed
FROM retimed l
LEFT JOIN holding now ON now.machine = l.machine AND now.instant = ts
LEFT JOIN holding was ON was.machine = l.machine AND was.instant = logged_ts
