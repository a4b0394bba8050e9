SELECT line_id, machine, temperature_c FROM typed_logger_lines
