WITH lines AS (
    SELECT *, count(*) AS copies FROM typed_readings GROUP BY ALL
), compared AS (
    SELECT *,
        lag(ts IGNORE NULLS) OVER (PARTITION BY machine, src_file ORDER BY src_row, reading_id)
            AS previous_ts,
        count(DISTINCT src_file) OVER (PARTITION BY machine, ts) AS files
    FROM lines
)
SELECT machine, src_file, count(*) AS lines, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) - count(ts) AS no_time, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (ts < previous_ts) AS backward_steps,
    count(ts) FILTER (files > 1) AS shared_lines,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late_lines
FROM compared
GROUP BY ALL
