SELECT r.machine, r.n_ul, r.t_drying, r.t_duration,
    CASE WHEN l.dryness IS NULL THEN 'added' WHEN r.dryness IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    l.dryness AS old_dryness, r.dryness AS new_dryness,
    count(*) AS readings, count(DISTINCT run_id) AS runs
FROM labelled_readings r
LEFT JOIN sheet_labels l ON l.sheet_age = 2 AND l.machine = r.machine
    AND [l.n_ul, l.t_drying, l.t_duration] IS NOT DISTINCT FROM [r.n_ul, r.t_drying, r.t_duration]
WHERE l.dryness IS DISTINCT FROM r.dryness
GROUP BY ALL
