SELECT reading_id, machine, ts, n_ul, t_drying, dryness
FROM recorder_in_runs LEFT JOIN dryness_labels USING (machine, n_ul, t_drying)
