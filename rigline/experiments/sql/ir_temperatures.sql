-- The mean infrared temperature of each machine and complete setting.
SELECT h.machine, h.n_ul, h.t_drying, h.t_duration, avg(s.ir_temp) AS ir_temp_c
FROM typed_ir_sheet s JOIN typed_ir_sheet h ON h.sample_id = s.block_id
WHERE s.ir_temp IS NOT NULL
    AND (h.n_ul IS NOT NULL AND h.t_drying IS NOT NULL OR h.t_duration IS NOT NULL)
GROUP BY ALL
