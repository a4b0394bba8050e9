WITH uses AS (
    SELECT machine, n_ul, t_drying, t_duration, run_id FROM valid_runs WHERE complete
    UNION ALL BY NAME
    SELECT machine, n_ul, t_drying, t_duration, sheet_age FROM typed_lab_sheet WHERE complete
    UNION ALL BY NAME
    SELECT machine, n_ul, t_drying, t_duration, dryness AS stored FROM dryness_labels
), counted AS (
    SELECT machine, n_ul, t_drying, t_duration, count(run_id) AS runs,
        count(*) FILTER (sheet_age = 1) AS current_blocks,
        count(*) FILTER (sheet_age > 1) AS older_blocks, max(stored) AS dryness
    FROM uses
    GROUP BY ALL
)
SELECT *, CASE WHEN runs = 0 THEN 'never_run' WHEN dryness IS NOT NULL THEN 'labelled'
               WHEN current_blocks > 0 THEN 'incomplete_head'
               WHEN older_blocks > 0 THEN 'superseded' ELSE 'never_weighed' END AS status
FROM counted
