-- Infrared samples with their temperatures, their own setting and their block.
SELECT sample_id, i.machine, i.src_file, num_testrun,
    t.as_number AS ir_temp, a.as_number AS ir_mean,
    CASE WHEN kind = 'rotary' THEN i.n_ul END AS n_ul,
    CASE WHEN kind = 'rotary' THEN t_dryness END AS t_drying,
    CASE WHEN kind = 'pulse' THEN t_duration_impulse END AS t_duration,
    last_value(CASE WHEN coalesce(i.n_ul, t_dryness, t_duration_impulse) IS NOT NULL
                    THEN sample_id END IGNORE NULLS)
        OVER (PARTITION BY i.machine, i.src_file ORDER BY i.src_row, sample_id) AS block_id
FROM ir_sheet i
LEFT JOIN machines USING (machine)
LEFT JOIN text_cells t ON t.name = 'ir_temp' AND t.row_id = sample_id
LEFT JOIN text_cells a ON a.name = 'ir_mean' AND a.row_id = sample_id
