SELECT machine, ts, list(sensor ORDER BY sensor) AS sensors,
    list(temperature_c ORDER BY sensor) AS temperatures
FROM logged_times
JOIN (SELECT DISTINCT machine, sensor FROM logger_long_series) USING (machine)
LEFT JOIN logger_long_series USING (machine, sensor, ts)
GROUP BY ALL
