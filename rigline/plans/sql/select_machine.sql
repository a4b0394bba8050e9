SELECT run_id, machine, start_time, end_time, kind, n_ul, t_drying, t_duration FROM typed_protocol
