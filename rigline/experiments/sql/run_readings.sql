-- The counted readings inside runs, with their run.
SELECT *, (epoch_us(ts) - epoch_us(start_time)) / 1e6 AS elapsed_seconds
FROM counted_readings JOIN run_of_instant USING (machine, ts)
