WITH RECURSIVE links AS (
    SELECT sensor_a AS sensor, sensor_b AS other FROM sensor_pair_agreement
    UNION
    SELECT sensor_b, sensor_a FROM sensor_pair_agreement
), sensors AS (
    SELECT sensor, count(DISTINCT machine) AS machines FROM logger_readings GROUP BY ALL
), reached AS (
    SELECT sensor, sensor AS other FROM sensors
    UNION
    SELECT r.sensor, l.other FROM reached r JOIN links l ON l.sensor = r.other
)
SELECT s.sensor, min(other) AS group_sensor, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.sensor = s.sensor) AS linked_sensors, machines
FROM sensors s JOIN reached r ON r.sensor = s.sensor
GROUP BY s.sensor, machines
