-- Every non-blank text cell of the loaded tables, with its value in the column's format.
WITH cells AS (
    SELECT 'logger_lines' AS table_name, line_id AS row_id, machine, src_file, src_row, name, cell
    FROM logger_lines UNPIVOT (cell FOR name IN (log_time, temperature_c, serial_number))
    UNION ALL
    SELECT 'run_protocol', run_id, machine, src_file, src_row, name, cell
    FROM run_protocol UNPIVOT (cell FOR name IN (start_time, end_time))
    UNION ALL
    SELECT 'logger_windows', window_id, machine, src_file, src_row, name, cell
    FROM logger_windows UNPIVOT (cell FOR name IN (start_time, end_time))
    UNION ALL
    SELECT 'lab_sheet', weighing_id, machine, src_file, src_row, name, cell
    FROM lab_sheet UNPIVOT (cell FOR name IN (t_duration, m_before, m_after, m_diff, m_diff_mean))
    UNION ALL
    SELECT 'ir_sheet', sample_id, machine, src_file, src_row, name, cell
    FROM ir_sheet UNPIVOT (cell FOR name IN (ir_temp, ir_mean))
), trimmed AS (
    SELECT *, trim(cell, ' ') AS text FROM cells
)
SELECT *,
    CASE WHEN text LIKE '%.0000 %' THEN NULL
         WHEN name LIKE '%time' AND regexp_full_match(text, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d')
         THEN try_strptime(text, '%d.%m.%Y %H:%M')
         WHEN name = 'log_time' AND regexp_full_match(text, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d:\d\d')
         THEN try_strptime(text, '%d.%m.%Y %H:%M:%S') END AS as_time,
    CASE WHEN regexp_matches(name, '^(m_|ir_|temperature)')
              AND regexp_full_match(text, '-?\d{1,9}(,\d{1,15})?')
         THEN replace(text, ',', '.')::DECIMAL(24, 15) END AS as_number,
    CASE WHEN name = 'serial_number' AND regexp_full_match(text, '\d{1,18}')
              OR name = 't_duration' AND regexp_full_match(text, '\d{1,18}s?')
         THEN rtrim(text, 's')::BIGINT END AS as_integer
FROM trimmed
WHERE text NOT IN ('', 'NA', 'NaN', 'nan')
