WITH centred AS (
    SELECT *, median(m_diff::DECIMAL(30, 17)) OVER (PARTITION BY block_id) AS middle
    FROM block_gains
    QUALIFY count(*) OVER (PARTITION BY block_id) >= 5
), spread AS (
    SELECT *, median(abs(m_diff - middle)) OVER (PARTITION BY block_id) AS deviation FROM centred
)
SELECT weighing_id, machine, block_id, s.m_diff::DOUBLE AS m_diff,
    middle::DOUBLE AS block_median, deviation::DOUBLE AS block_mad
FROM spread s
WHERE abs(s.m_diff - middle) > 5 * deviation
