SELECT reading_id, machine, ts, run_id, n_ul, t_drying, t_duration FROM recorder_in_runs
