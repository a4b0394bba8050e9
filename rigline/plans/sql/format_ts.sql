SELECT reading_id, machine, ts, strftime(ts, '%Y-%m-%d %H:%M') AS label FROM recorder_readings
