SELECT machine, date_trunc('minute', ts) AS minute_start, count(*) AS readings,
    avg(air_temp_c) AS mean_air_temp_c, max(air_temp_c) AS max_air_temp_c,
    avg(humidity_pct) AS mean_humidity_pct, avg(power_kw) AS mean_power_kw
FROM distinct_readings
WHERE received_at <= ts + INTERVAL 1 HOUR
GROUP BY ALL
