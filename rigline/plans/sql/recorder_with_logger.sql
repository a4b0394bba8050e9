WITH nearest AS (
    SELECT reading_id, sensor, l.ts AS logger_ts, temperature_c
    FROM run_readings r JOIN logger_readings l ON l.machine = r.machine
        AND l.ts BETWEEN r.ts - INTERVAL 60 SECOND AND r.ts + INTERVAL 60 SECOND
    QUALIFY row_number() OVER (
        PARTITION BY reading_id, sensor ORDER BY abs(epoch_us(l.ts) - epoch_us(r.ts)), l.ts) = 1
)
SELECT reading_id, sensor, machine, ts, run_id, air_temp_c, logger_ts, temperature_c
FROM run_readings LEFT JOIN nearest USING (reading_id)
