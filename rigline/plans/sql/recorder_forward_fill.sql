WITH filled AS (
    SELECT reading_id, machine, ts,
        last_value(air_temp_c IGNORE NULLS) OVER recent AS air_temp_c,
        last_value(exhaust_temp_c IGNORE NULLS) OVER recent AS exhaust_temp_c,
        last_value(humidity_pct IGNORE NULLS) OVER recent AS humidity_pct,
        last_value(speed_rpm IGNORE NULLS) OVER recent AS speed_rpm,
        last_value(power_kw IGNORE NULLS) OVER recent AS power_kw,
        list_count([c.air_temp_c, c.exhaust_temp_c, c.humidity_pct, c.speed_rpm, c.power_kw]) AS own
    FROM counted_readings c
    WINDOW recent AS (PARTITION BY machine ORDER BY ts RANGE INTERVAL 60 SECOND PRECEDING)
)
SELECT * EXCLUDE (own),
    list_count([air_temp_c, exhaust_temp_c, humidity_pct, speed_rpm, power_kw]) - own
        AS filled_channels
FROM filled
