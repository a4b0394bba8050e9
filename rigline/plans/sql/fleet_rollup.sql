WITH dated AS (
    SELECT DISTINCT reading_id, machine, run_id, dryness, site, kind,
        date_trunc('month', ts)::DATE AS month_start
    FROM labelled_readings LEFT JOIN machines USING (machine)
)
SELECT 3 - grouping(site) - grouping(kind) - grouping(month_start) AS depth, site, kind,
    month_start, count(DISTINCT machine) AS machines, count(DISTINCT run_id) AS runs,
    count(*) AS readings, count(dryness) AS labelled, avg(dryness) AS mean_dryness
FROM dated
GROUP BY ROLLUP (site, kind, month_start)
HAVING count(*) > 0
