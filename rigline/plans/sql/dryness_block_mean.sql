WITH blocks AS (
    SELECT block_id, count(m_diff) FILTER (NOT placeholder) AS weighings,
        count(*) FILTER (placeholder) AS placeholders, sum(m_diff) FILTER (NOT placeholder) AS gain
    FROM typed_lab_sheet
    GROUP BY ALL
)
SELECT b.block_id, machine, src_file, n_ul, t_drying, t_duration, weighings, placeholders,
    gain::DOUBLE / weighings AS computed_mean, m_diff_mean::DOUBLE AS stored_mean,
    abs(gain - weighings * m_diff_mean) > weighings * 0.00005 AS mismatch
FROM blocks b JOIN typed_lab_sheet ON weighing_id = b.block_id
