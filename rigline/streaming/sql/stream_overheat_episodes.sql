WITH series AS (
    SELECT *, row_number() OVER (PARTITION BY machine ORDER BY ts, reading_id) AS place
    FROM distinct_readings
    WHERE ts IS NOT NULL AND air_temp_c IS NOT NULL
), hot AS (
    SELECT h.*, c.place AS closing_place, c.ts AS closed_at
    FROM series h ASOF LEFT JOIN (SELECT * FROM series WHERE air_temp_c < 60) c
        ON c.machine = h.machine AND h.place < c.place
    WHERE h.air_temp_c >= 65
), openings AS (
    SELECT * FROM hot
    QUALIFY row_number() OVER (PARTITION BY machine, closing_place ORDER BY place) = 1
)
SELECT o.reading_id AS open_reading_id, o.machine, o.ts AS opened_at, closed_at,
    count(*) AS readings, max(s.air_temp_c) AS peak_temp_c
FROM openings o JOIN series s ON s.machine = o.machine AND s.place >= o.place
    AND coalesce(s.place < closing_place, true)
GROUP BY ALL
