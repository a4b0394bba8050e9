SELECT weighing_id, src_file, machine, n_ul, t_drying, t_duration, n_set,
    m_before::DOUBLE AS m_before, m_after::DOUBLE AS m_after, m_diff::DOUBLE AS m_diff,
    m_diff_mean::DOUBLE AS m_diff_mean
FROM complete_heads
