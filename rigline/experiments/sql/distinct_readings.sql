-- Each reading id once.
SELECT DISTINCT * FROM typed_readings
