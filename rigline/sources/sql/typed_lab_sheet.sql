-- Weighings with their masses, their own setting and their block.
WITH weighings AS (
    SELECT weighing_id, l.machine, l.src_file, l.src_row, n_ul, t_drying, n_set,
        max(as_integer) AS t_duration,
        count(text) FILTER (name = 't_duration') > 0 AS has_duration,
        max(as_number) FILTER (name = 'm_before') AS m_before,
        max(as_number) FILTER (name = 'm_after') AS m_after,
        max(as_number) FILTER (name = 'm_diff') AS m_diff,
        max(as_number) FILTER (name = 'm_diff_mean') AS m_diff_mean
    FROM lab_sheet l
    LEFT JOIN text_cells ON table_name = 'lab_sheet' AND row_id = weighing_id
    GROUP BY ALL
)
SELECT w.* REPLACE (
        CASE WHEN kind = 'rotary' THEN w.n_ul END AS n_ul,
        CASE WHEN kind = 'rotary' THEN w.t_drying END AS t_drying,
        CASE WHEN kind = 'pulse' THEN w.t_duration END AS t_duration),
    CASE kind WHEN 'rotary' THEN w.n_ul IS NOT NULL AND w.t_drying IS NOT NULL
              WHEN 'pulse' THEN w.t_duration IS NOT NULL ELSE false END AS complete,
    coalesce(m_before = 0 AND m_after = 0 AND m_diff = 0, false) AS placeholder,
    dense_rank() OVER (PARTITION BY machine ORDER BY src_file DESC) AS sheet_age,
    last_value(CASE WHEN w.n_ul IS NOT NULL OR w.t_drying IS NOT NULL OR has_duration
                    THEN weighing_id END IGNORE NULLS)
        OVER (PARTITION BY machine, src_file ORDER BY src_row, weighing_id) AS block_id
FROM weighings w
LEFT JOIN machines USING (machine)
