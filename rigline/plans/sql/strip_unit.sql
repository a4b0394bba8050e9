SELECT weighing_id, l.machine, as_integer AS t_duration
FROM lab_sheet l LEFT JOIN text_cells ON name = 't_duration' AND row_id = weighing_id
