-- Each sensor's newest reading in the raw slice.
SELECT sensor_id, id, "timestamp", device_type, temperature, humidity, pressure, co2_level,
       battery_level, status, location_x, location_y
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp" DESC, id DESC) AS rn
  FROM sensor_readings
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00' AND sensor_id IS NOT NULL
) WHERE rn = 1
