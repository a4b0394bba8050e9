-- The distinct times of the long logger series.
SELECT DISTINCT machine, ts FROM logger_long_series
