WITH costs AS (
    SELECT machine, n_ul, t_drying, t_duration, count(*) AS runs,
        avg(energy_kwh) AS mean_energy_kwh, dryness
    FROM run_energy JOIN run_labels USING (run_id)
    WHERE covered_seconds > 0 AND 4 * covered_seconds >= 3 * run_seconds
    GROUP BY ALL
)
SELECT c.*, 1 + count(*) FILTER (o.dryness < c.dryness) AS dryness_rank,
    NOT bool_or(o.dryness <= c.dryness AND o.mean_energy_kwh <= c.mean_energy_kwh
        AND (o.dryness < c.dryness OR o.mean_energy_kwh < c.mean_energy_kwh)) AS efficient
FROM costs c JOIN costs o USING (machine)
GROUP BY ALL
