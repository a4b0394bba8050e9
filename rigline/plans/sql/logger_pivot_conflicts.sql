SELECT machine, sensor, ts, count(*) AS lines, count(DISTINCT src_file) AS files,
    min(line_id) AS kept_line_id, min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
    count(DISTINCT temperature_c) > 1 AS contradiction
FROM typed_logger_lines
WHERE sensor IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
