WITH gains AS (
    SELECT *, avg(m_diff) OVER setting AS setting_mean, avg(m_diff) OVER rig AS machine_mean,
        min(m_diff) OVER setting < max(m_diff) OVER setting AS scatters
    FROM block_gains
    WHERE complete AND sheet_age = 1
    WINDOW rig AS (PARTITION BY machine),
        setting AS (PARTITION BY machine, n_ul, t_drying, t_duration)
), sums AS (
    SELECT machine, count(DISTINCT [n_ul, t_drying, t_duration]) AS settings, count(*) AS weighings,
        CASE WHEN min(m_diff) < max(m_diff) THEN sum((setting_mean - machine_mean) ** 2)
             ELSE 0 END AS ss_between,
        sum(CASE WHEN scatters THEN (m_diff - setting_mean) ** 2 ELSE 0 END) AS ss_within
    FROM gains
    GROUP BY ALL
)
SELECT *,
    CASE WHEN settings > 1 AND ss_within > 0
         THEN (ss_between / (settings - 1)) / (ss_within / (weighings - settings))
         END AS f_statistic,
    ss_between / nullif(ss_between + ss_within, 0) AS explained_share
FROM sums
