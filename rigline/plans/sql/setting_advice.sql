WITH judged AS (
    SELECT r.*, dryness, (
        SELECT arg_max(target_dryness, (valid_from, target_id)) FROM dryness_targets t
        WHERE t.machine = r.machine AND valid_from <= start_time AND isfinite(target_dryness)
    ) AS target_dryness
    FROM valid_runs r LEFT JOIN run_labels USING (run_id)
    WHERE t_duration IS NOT NULL OR (n_ul IS NOT NULL AND t_drying IS NOT NULL)
), thriftiest AS (
    SELECT run_id, s.* FROM judged r JOIN setting_tradeoff s USING (machine)
    WHERE s.dryness <= target_dryness
    QUALIFY mean_energy_kwh <= min(mean_energy_kwh) OVER (PARTITION BY run_id) + 1e-9
), advised AS (
    SELECT * FROM thriftiest
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY dryness, n_ul, t_drying, t_duration) = 1
)
SELECT run_id, r.machine, r.dryness, target_dryness, r.dryness <= target_dryness AS target_met,
    a.n_ul AS advised_n_ul, a.t_drying AS advised_t_drying, a.t_duration AS advised_t_duration,
    if(abs(o.mean_energy_kwh - a.mean_energy_kwh) < 1e-6, 0, o.mean_energy_kwh - a.mean_energy_kwh)
        AS saving_kwh
FROM judged r LEFT JOIN advised a USING (run_id)
LEFT JOIN setting_tradeoff o ON o.machine = r.machine
    AND [o.n_ul, o.t_drying, o.t_duration] IS NOT DISTINCT FROM [r.n_ul, r.t_drying, r.t_duration]
