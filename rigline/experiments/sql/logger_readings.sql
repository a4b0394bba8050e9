-- The rows of the long logger series that have a temperature.
SELECT * FROM logger_long_series WHERE temperature_c IS NOT NULL
