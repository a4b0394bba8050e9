WITH times AS (
    SELECT 'recorder' AS source, machine, ts FROM recorder_readings
    UNION
    SELECT 'logger', machine, ts FROM logger_readings
), runs AS (
    SELECT *, unnest(['recorder', 'logger']) AS source FROM valid_runs
), cuts AS (
    SELECT run_id, source, machine, ts, true AS is_instant
    FROM runs JOIN times USING (source, machine)
    WHERE ts BETWEEN start_time AND end_time
    UNION ALL
    SELECT run_id, source, machine, unnest([start_time, end_time]), false FROM runs
), gaps AS (
    SELECT *,
        epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY run_id, source ORDER BY ts)) AS gap
    FROM cuts
)
SELECT run_id, source, machine, count(*) FILTER (is_instant) AS instants,
    max(gap) / 1e6 AS longest_gap_seconds, count(*) FILTER (gap > 90e6) AS outages,
    coalesce(sum(gap) FILTER (gap > 90e6), 0) / 1e6 AS outage_seconds
FROM gaps
GROUP BY ALL
