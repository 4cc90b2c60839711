-- Per sensor, status changes between consecutive readings ordered by time then id.
WITH r AS (
  SELECT sensor_id, status,
         lag(status) OVER (PARTITION BY sensor_id ORDER BY "timestamp", id) AS prev
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT sensor_id, prev AS from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM r
WHERE prev IS NOT NULL AND prev IS DISTINCT FROM status
GROUP BY 1, 2, 3
