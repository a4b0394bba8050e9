SELECT machine, sensor, ts, temperature_c, line_id, src_file
FROM typed_logger_lines
WHERE sensor IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine, sensor, ts ORDER BY line_id) = 1
