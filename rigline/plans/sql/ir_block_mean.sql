WITH blocks AS (
    SELECT block_id, count(ir_temp) AS samples, sum(ir_temp) AS degrees,
        min(ir_temp)::DOUBLE AS min_temp, max(ir_temp)::DOUBLE AS max_temp
    FROM typed_ir_sheet
    GROUP BY ALL
)
SELECT b.block_id, machine, src_file, n_ul, t_drying, t_duration, num_testrun, samples,
    degrees::DOUBLE / samples AS computed_mean, min_temp, max_temp, ir_mean::DOUBLE AS stored_mean,
    abs(degrees - samples * ir_mean) > samples * 0.01 AS mismatch
FROM blocks b JOIN typed_ir_sheet ON sample_id = b.block_id
