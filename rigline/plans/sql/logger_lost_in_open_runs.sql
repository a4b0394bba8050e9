SELECT o.run_id AS open_run_id, l.run_id AS hiding_run_id, machine, count(*) AS lost_times,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM run_of_logged_time o JOIN latest_line_of_logged_time l USING (machine, ts)
WHERE NOT is_kept
GROUP BY ALL
