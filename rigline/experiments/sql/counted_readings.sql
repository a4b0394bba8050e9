-- The reading with the greatest id for each machine and time.
SELECT * FROM typed_readings
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine, ts ORDER BY reading_id DESC) = 1
