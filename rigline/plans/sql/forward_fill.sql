SELECT line_id, machine, src_file, src_row, serial_number FROM typed_logger_lines
