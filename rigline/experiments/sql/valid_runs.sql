-- Protocol lines whose start is not after their end.
SELECT * FROM typed_protocol WHERE start_time <= end_time
