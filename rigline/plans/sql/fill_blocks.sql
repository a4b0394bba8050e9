SELECT w.weighing_id, w.machine, w.src_file, w.block_id,
    CASE WHEN w.block_id IS NOT NULL THEN row_number() OVER block END AS block_row,
    h.n_ul, h.t_drying, h.t_duration,
    CASE WHEN w.block_id IS NOT NULL THEN last_value(w.n_set IGNORE NULLS) OVER block END AS n_set,
    w.m_diff::DOUBLE AS m_diff
FROM typed_lab_sheet w LEFT JOIN typed_lab_sheet h ON h.weighing_id = w.block_id
WINDOW block AS (PARTITION BY w.block_id ORDER BY w.src_row, w.weighing_id)
