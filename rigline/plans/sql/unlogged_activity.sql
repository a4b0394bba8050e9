WITH unlogged_readings AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY machine ORDER BY ts) + INTERVAL 60 SECOND AS is_new
    FROM counted_readings c
    WHERE power_kw >= 1 AND NOT EXISTS (
        SELECT 1 FROM valid_runs r
        WHERE r.machine = c.machine AND c.ts BETWEEN start_time AND end_time)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY machine ORDER BY ts) AS episode
    FROM unlogged_readings
)
SELECT machine, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
    avg(power_kw) AS mean_power_kw, max(speed_rpm) AS max_rpm
FROM numbered
GROUP BY machine, episode
HAVING max(ts) >= min(ts) + INTERVAL 60 SECOND
