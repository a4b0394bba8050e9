-- Logger windows with their times.
SELECT w.* REPLACE (s.as_time AS start_time, e.as_time AS end_time)
FROM logger_windows w
LEFT JOIN text_cells s ON s.table_name = 'logger_windows' AND s.name = 'start_time'
    AND s.row_id = window_id
LEFT JOIN text_cells e ON e.table_name = 'logger_windows' AND e.name = 'end_time'
    AND e.row_id = window_id
