SELECT machine, ts, row_number() OVER (PARTITION BY machine ORDER BY ts) - 1 AS x FROM logged_times
