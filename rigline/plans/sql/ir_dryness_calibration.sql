WITH lines AS (
    SELECT l.machine, count(*) AS points, regr_slope(dryness, ir_temp_c) AS b,
        regr_intercept(dryness, ir_temp_c) AS a, corr(dryness, ir_temp_c) AS r,
        count(*) >= 3 AND max(dryness) - min(dryness) >= 1e-6
            AND max(ir_temp_c) - min(ir_temp_c) >= 1e-6 AS is_defined
    FROM dryness_labels l JOIN ir_temperatures i ON i.machine = l.machine
        AND [l.n_ul, l.t_drying, l.t_duration]
            IS NOT DISTINCT FROM [i.n_ul, i.t_drying, i.t_duration]
    GROUP BY ALL
)
SELECT machine, points, CASE WHEN is_defined THEN b END AS slope,
    CASE WHEN is_defined THEN a END AS intercept, CASE WHEN is_defined THEN r END AS correlation
FROM lines
