-- Protocol lines with their times, their machine's kind and the setting that this kind uses.
SELECT p.run_id, p.machine, p.src_file, p.src_row, m.kind,
    s.as_time AS start_time, e.as_time AS end_time,
    CASE WHEN kind = 'rotary' THEN p.n_ul END AS n_ul,
    CASE WHEN kind = 'rotary' THEN p.t_drying END AS t_drying,
    CASE WHEN kind = 'pulse' THEN p.t_duration END AS t_duration,
    CASE kind WHEN 'rotary' THEN p.n_ul IS NOT NULL AND p.t_drying IS NOT NULL
              WHEN 'pulse' THEN p.t_duration IS NOT NULL ELSE false END AS complete
FROM run_protocol p
LEFT JOIN machines m USING (machine)
LEFT JOIN text_cells s ON s.table_name = 'run_protocol' AND s.name = 'start_time'
    AND s.row_id = run_id
LEFT JOIN text_cells e ON e.table_name = 'run_protocol' AND e.name = 'end_time'
    AND e.row_id = run_id
