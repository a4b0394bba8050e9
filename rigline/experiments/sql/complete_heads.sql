-- Weighings that lack no cell.
SELECT * FROM typed_lab_sheet
WHERE complete AND n_set IS NOT NULL AND m_before + m_after + m_diff + m_diff_mean IS NOT NULL
