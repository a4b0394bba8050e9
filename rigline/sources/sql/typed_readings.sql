-- Recorder rows with NaN and infinite values as null.
SELECT * REPLACE (
    CASE WHEN isfinite(air_temp_c) THEN air_temp_c END AS air_temp_c,
    CASE WHEN isfinite(exhaust_temp_c) THEN exhaust_temp_c END AS exhaust_temp_c,
    CASE WHEN isfinite(humidity_pct) THEN humidity_pct END AS humidity_pct,
    CASE WHEN isfinite(speed_rpm) THEN speed_rpm END AS speed_rpm,
    CASE WHEN isfinite(power_kw) THEN power_kw END AS power_kw)
FROM recorder_readings
