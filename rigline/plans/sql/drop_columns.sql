SELECT * EXCLUDE (n_set, m_before, m_after, m_diff) FROM drop_incomplete
