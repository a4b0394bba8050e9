SELECT run_id, machine, start_time, end_time FROM typed_protocol
