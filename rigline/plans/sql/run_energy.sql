WITH steps AS (
    SELECT run_id, power_kw, epoch_us(ts) - epoch_us(lag(ts) OVER run) AS micros,
        (power_kw + lag(power_kw) OVER run) / 2 AS mean_kw
    FROM run_readings
    WHERE power_kw IS NOT NULL
    WINDOW run AS (PARTITION BY run_id ORDER BY ts)
)
SELECT run_id, machine, n_ul, t_drying, t_duration,
    date_diff('second', start_time, end_time) AS run_seconds,
    coalesce(sum(micros) FILTER (micros <= 60e6), 0) / 1e6 AS covered_seconds,
    coalesce(sum(micros * mean_kw) FILTER (micros <= 60e6), 0) / 3600e6 AS energy_kwh,
    max(power_kw) AS peak_kw
FROM valid_runs LEFT JOIN steps USING (run_id)
GROUP BY ALL
