SELECT line_id, machine, ts FROM typed_logger_lines
