SELECT reading_id, machine, ts, t_duration, dryness
FROM recorder_in_runs LEFT JOIN dryness_labels USING (machine, t_duration)
