WITH runs AS (
    SELECT * FROM valid_runs WHERE start_time < end_time
), minutes AS (
    SELECT DISTINCT machine, unnest(range(start_time, end_time, INTERVAL 1 MINUTE)) AS busy
    FROM runs
), numbered AS (
    SELECT machine, busy::DATE AS run_date,
        busy - INTERVAL 1 MINUTE * row_number() OVER (PARTITION BY machine ORDER BY busy) AS island
    FROM minutes
), pieces AS (
    SELECT machine, run_date, island, count(*) AS length FROM numbered GROUP BY ALL
)
SELECT machine, run_date, sum(length)::BIGINT AS busy_minutes, count(*) AS periods,
    max(length) AS longest_minutes,
    (SELECT count(*) FROM runs r WHERE r.machine = p.machine AND start_time::DATE = p.run_date)
        AS runs_started
FROM pieces p
GROUP BY machine, run_date
