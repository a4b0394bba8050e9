SELECT weighing_id, machine, w.m_before::DOUBLE AS m_before, w.m_after::DOUBLE AS m_after,
    m_diff::DOUBLE AS stored_diff, (w.m_after - w.m_before)::DOUBLE AS computed_diff,
    abs(w.m_after - w.m_before - m_diff) > 0.00005 AS mismatch, placeholder
FROM typed_lab_sheet w
WHERE coalesce(w.m_before, w.m_after, m_diff) IS NOT NULL
