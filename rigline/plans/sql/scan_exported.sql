SELECT * FROM logger_in_runs
