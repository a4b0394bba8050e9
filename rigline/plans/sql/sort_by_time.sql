SELECT run_id, machine, start_time, end_time,
    row_number() OVER (ORDER BY start_time NULLS LAST, run_id) - 1 AS position
FROM typed_protocol
