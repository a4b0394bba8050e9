SELECT reading_id, machine, ts, air_temp_c, median(air_temp_c) OVER seven AS window_median
FROM counted_readings
WHERE air_temp_c IS NOT NULL
WINDOW seven AS (PARTITION BY machine ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER seven = 7 AND max(ts) OVER seven <= min(ts) OVER seven + INTERVAL 300 SECOND
    AND abs(air_temp_c - window_median) > 5.005
