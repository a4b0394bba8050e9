SELECT serial_number, count(*) AS downloads, sensor
FROM typed_logger_lines
WHERE written IS NOT NULL
GROUP BY ALL
