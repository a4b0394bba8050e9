SELECT r.*, dryness FROM recorder_in_runs r LEFT JOIN run_labels USING (run_id)
