SELECT machine, x, ts, strftime(ts, '%Y-%m-%d %H:%M') AS tick_label
FROM gapless_index
QUALIFY x % greatest(count(*) OVER (PARTITION BY machine) // 10, 1) = 0
