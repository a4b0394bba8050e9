WITH pairs AS (
    SELECT machine, a.sensor AS sensor_a, b.sensor AS sensor_b,
        a.temperature_c - b.temperature_c AS d
    FROM logger_readings a JOIN logger_readings b USING (machine, ts)
    WHERE a.sensor < b.sensor
)
SELECT machine, sensor_a, sensor_b, count(*) AS shared_times,
    CASE WHEN abs(avg(d)) < 1e-9 THEN 0 ELSE avg(d) END AS mean_difference,
    sqrt(avg(d * d)) AS rms_difference, max(abs(d)) AS max_difference
FROM pairs
GROUP BY ALL
