SELECT machine, n_ul, t_drying, t_duration, dryness, weighing_id, src_file, candidates
FROM sheet_labels
WHERE sheet_age = 1
