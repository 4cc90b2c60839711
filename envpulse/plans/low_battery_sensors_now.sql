-- Sensors whose newest reading shows a battery strictly below 5.
SELECT sensor_id, id, "timestamp", battery_level, status
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp" DESC, id DESC) AS rn
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL
) WHERE rn = 1 AND battery_level < 5 AND NOT isnan(battery_level)
