-- The stored gains that count for a block, with the block's setting.
SELECT w.weighing_id, w.m_diff, h.block_id, h.machine, h.n_ul, h.t_drying, h.t_duration,
    h.complete, h.sheet_age
FROM typed_lab_sheet w JOIN typed_lab_sheet h ON h.weighing_id = w.block_id
WHERE w.m_diff IS NOT NULL AND NOT w.placeholder
