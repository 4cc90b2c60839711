-- Distinct positions and newest position of each sensor.
WITH located AS (
  SELECT * FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND location_x IS NOT NULL AND location_y IS NOT NULL
), counts AS (
  SELECT sensor_id, CAST(count(DISTINCT (location_x, location_y)) AS BIGINT) AS positions
  FROM located GROUP BY sensor_id
), last AS (
  SELECT sensor_id, location_x AS last_x, location_y AS last_y FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp" DESC, id DESC) AS rn
    FROM located WHERE "timestamp" IS NOT NULL
  ) WHERE rn = 1
), sensors AS (
  SELECT DISTINCT sensor_id FROM sensor_readings WHERE sensor_id IS NOT NULL
)
SELECT s.sensor_id, coalesce(c.positions, 0) AS positions, l.last_x, l.last_y
FROM sensors s LEFT JOIN counts c USING (sensor_id) LEFT JOIN last l USING (sensor_id)
