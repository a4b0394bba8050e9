-- The dryness of each valid run's setting.
SELECT run_id, dryness
FROM valid_runs r JOIN dryness_labels l ON l.machine = r.machine
    AND [l.n_ul, l.t_drying, l.t_duration] IS NOT DISTINCT FROM [r.n_ul, r.t_drying, r.t_duration]
