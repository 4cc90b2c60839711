-- Per sensor, consecutive stored readings more than five minutes apart.
WITH r AS (
  SELECT sensor_id, "timestamp",
         lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS prev
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT sensor_id, prev AS silent_from, "timestamp" AS silent_until,
       (epoch_us("timestamp") - epoch_us(prev)) / 60000000.0 AS silent_minutes
FROM r
WHERE prev IS NOT NULL AND (epoch_us("timestamp") - epoch_us(prev)) / 60000000.0 > 5
