SELECT w.* FROM pivot_sensors w JOIN latest_line_of_logged_time USING (machine, ts) WHERE is_kept
