SELECT line_id, l.machine, sensor, l.ts, temperature_c, count(air_temp_c) AS partners,
    avg(air_temp_c) AS recorder_temp_c
FROM typed_logger_lines l
LEFT JOIN distinct_readings r ON r.machine = l.machine
    AND r.ts > l.ts - INTERVAL 60 SECOND AND r.ts <= l.ts
WHERE sensor IS NOT NULL AND l.ts IS NOT NULL AND temperature_c IS NOT NULL
GROUP BY ALL
