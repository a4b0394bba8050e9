SELECT run_id, machine, count(*) AS readings, max(ts) AS last_ts,
    max(humidity_pct) AS peak_humidity,
    last(humidity_pct ORDER BY ts, reading_id) FILTER (humidity_pct IS NOT NULL) AS latest_humidity
FROM distinct_readings JOIN run_of_instant USING (machine, ts)
GROUP BY ALL
