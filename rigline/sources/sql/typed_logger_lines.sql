-- Logger lines with their time, their temperature and the serial that holds for them.
WITH lines AS (
    SELECT line_id, l.machine, l.src_file, l.src_row, max(as_time) AS ts,
        max(as_number)::VARCHAR::DOUBLE AS temperature_c,
        max(text) FILTER (name = 'serial_number') AS written
    FROM logger_lines l
    LEFT JOIN text_cells ON table_name = 'logger_lines' AND row_id = line_id
    GROUP BY ALL
), filled AS (
    SELECT *, last_value(written IGNORE NULLS) OVER (
        PARTITION BY machine, src_file ORDER BY src_row, line_id) AS serial_number
    FROM lines
)
SELECT *, CASE WHEN regexp_full_match(serial_number, '\d{1,18}')
               THEN 'Sensor_' || serial_number::BIGINT END AS sensor
FROM filled
