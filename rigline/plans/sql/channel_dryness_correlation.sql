WITH labelled AS (
    SELECT DISTINCT r.*, kind FROM labelled_readings r JOIN machines USING (machine)
    WHERE dryness IS NOT NULL
), variables AS (
    SELECT reading_id, kind, name, v
    FROM labelled UNPIVOT INCLUDE NULLS (
        v FOR name IN (air_temp_c, exhaust_temp_c, humidity_pct, speed_rpm, power_kw, dryness))
)
SELECT a.kind, a.name AS variable_a, b.name AS variable_b, count(a.v + b.v) AS n_pairs,
    CASE WHEN count(DISTINCT a.v) FILTER (b.v IS NOT NULL) > 1
              AND count(DISTINCT b.v) FILTER (a.v IS NOT NULL) > 1
         THEN corr(a.v, b.v) END AS correlation
FROM variables a JOIN variables b ON a.reading_id = b.reading_id AND a.name < b.name
GROUP BY ALL
