SELECT p.* REPLACE (t.start_time AS start_time, t.end_time AS end_time)
FROM run_protocol p JOIN typed_protocol t USING (run_id)
UNION ALL BY NAME
SELECT * FROM typed_windows
