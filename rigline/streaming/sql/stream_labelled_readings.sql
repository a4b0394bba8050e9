SELECT DISTINCT * EXCLUDE (message) FROM labelled_readings
