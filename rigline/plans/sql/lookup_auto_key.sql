SELECT reading_id, machine, ts, n_ul, t_drying, dryness, t_duration FROM labelled_readings
