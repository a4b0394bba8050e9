-- The first complete head of each setting in each lab file.
SELECT *, m_diff_mean::VARCHAR::DOUBLE AS dryness, count(*) OVER setting AS candidates
FROM complete_heads
WINDOW setting AS (PARTITION BY machine, src_file, n_ul, t_drying, t_duration)
QUALIFY row_number() OVER (setting ORDER BY src_row, weighing_id) = 1
