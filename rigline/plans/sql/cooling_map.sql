-- The moisture map but for the run's dryness, which takes a model.
WITH counted AS (
    SELECT * FROM ir_frames WHERE ts IS NOT NULL AND width >= 1 AND len(pixels) > 0
    QUALIFY row_number() OVER (PARTITION BY machine, ts ORDER BY frame_id DESC) = 1
), taken AS (
    SELECT run_id, f.* FROM counted f
    JOIN valid_runs r ON r.machine = f.machine AND ts BETWEEN start_time AND end_time
    QUALIFY row_number() OVER (PARTITION BY frame_id ORDER BY start_time DESC, run_id DESC) = 1
), image AS (
    SELECT run_id, place // width AS pixel_row, place % width AS pixel_col, machine,
        count(*) AS frames, median(value) AS temp_c
    FROM (SELECT *, unnest(pixels) AS value, generate_subscripts(pixels, 1) - 1 AS place FROM taken)
    WHERE isfinite(value)
    GROUP BY ALL
), cooled AS (
    SELECT *, round(median(temp_c) OVER (PARTITION BY run_id) - temp_c, 6) AS cooling_c FROM image
)
SELECT *, cooling_c >= 2 AS wet FROM cooled
