SELECT machine, n_ul, t_drying, t_duration, dryness FROM dryness_labels
