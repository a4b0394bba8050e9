WITH compared AS (
    SELECT r.run_id, count(*) - 1 AS overlapping_runs,
        bool_or(o.start_time <= r.start_time AND o.end_time >= r.end_time
            AND o.end_time - o.start_time > r.end_time - r.start_time) AS nested,
        min(o.run_id) FILTER (
            o.run_id < r.run_id AND o.start_time = r.start_time AND o.end_time = r.end_time
            AND [o.n_ul, o.t_drying, o.t_duration]
                IS NOT DISTINCT FROM [r.n_ul, r.t_drying, r.t_duration]) AS repeat_of
    FROM valid_runs r JOIN valid_runs o ON o.machine = r.machine
        AND o.start_time <= r.end_time AND r.start_time <= o.end_time
    GROUP BY ALL
)
SELECT run_id, machine, start_time, end_time,
    CASE WHEN start_time IS NULL AND end_time IS NULL THEN 'no_times'
         WHEN start_time IS NULL THEN 'no_start' WHEN end_time IS NULL THEN 'no_end'
         WHEN end_time < start_time THEN 'inverted' ELSE 'valid' END AS status,
    complete AS setting_complete, overlapping_runs, nested, repeat_of
FROM typed_protocol LEFT JOIN compared USING (run_id)
