WITH flagged AS (
    SELECT machine, channel, ts, v,
        v <> lag(v) OVER series OR ts > lag(ts) OVER series + INTERVAL 60 SECOND AS is_new
    FROM counted_readings UNPIVOT (v FOR channel IN (air_temp_c, exhaust_temp_c, humidity_pct))
    WINDOW series AS (PARTITION BY machine, channel ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY machine, channel ORDER BY ts) AS span
    FROM flagged
)
SELECT machine, channel, min(ts) AS first_ts, max(ts) AS last_ts, min(v) AS stuck_value,
    count(*) AS readings
FROM numbered
GROUP BY machine, channel, span
HAVING count(*) >= 10 AND max(ts) >= min(ts) + INTERVAL 300 SECOND
