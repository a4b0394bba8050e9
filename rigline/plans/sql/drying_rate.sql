WITH trends AS (
    SELECT r.reading_id, r.machine, r.run_id, r.ts, count(*) AS points,
        avg(o.humidity_pct) AS mean_humidity,
        regr_slope(o.humidity_pct, (epoch_us(o.ts) - epoch_us(r.ts)) / 60e6) AS slope
    FROM run_readings r JOIN run_readings o ON o.run_id = r.run_id
        AND o.ts BETWEEN r.ts - INTERVAL 120 SECOND AND r.ts
    WHERE r.humidity_pct IS NOT NULL AND o.humidity_pct IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (slope),
    CASE WHEN points < 3 THEN NULL WHEN abs(slope) < 1e-7 THEN 0 ELSE slope END AS slope_per_minute
FROM trends
