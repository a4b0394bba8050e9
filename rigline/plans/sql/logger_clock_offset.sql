WITH logged AS (
    SELECT machine, src_file, sensor, date_trunc('minute', ts) AS clock, avg(temperature_c) AS x
    FROM logger_readings
    GROUP BY ALL
), recorded AS (
    SELECT machine, date_trunc('minute', ts) AS clock, avg(air_temp_c) AS y
    FROM counted_readings
    WHERE air_temp_c IS NOT NULL
    GROUP BY ALL
), shifts AS (
    SELECT l.machine, src_file, sensor, offset_minutes, count(*) AS paired_minutes,
        corr(x, y) AS correlation
    FROM (SELECT *, unnest(range(-10, 11)) AS offset_minutes FROM logged) l
    JOIN recorded r ON r.machine = l.machine
        AND r.clock = l.clock - offset_minutes * INTERVAL 1 MINUTE
    GROUP BY ALL
    HAVING count(*) >= 20 AND max(x) - min(x) > 0.001 AND max(y) - min(y) > 0.001
), best AS (
    SELECT * FROM shifts
    QUALIFY correlation >= max(correlation) OVER (PARTITION BY machine, src_file, sensor) - 1e-9
)
SELECT * FROM best
QUALIFY row_number() OVER (
    PARTITION BY machine, src_file, sensor ORDER BY abs(offset_minutes), offset_minutes) = 1
