-- Stored windows after merging in the windows recomputed from the readings, keyed by start and sensor.
WITH inc AS (
  SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start, to_timestamp((epoch_us("timestamp") // 60000000) * 60) + INTERVAL 1 MINUTE AS window_end, sensor_id,
         avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(co2_level) AS avg_co2,
         avg(battery_level) AS avg_battery,
         CAST(count_if(status = 'warning') AS BIGINT) AS warning_count,
         CAST(count_if(status = 'malfunction') AS BIGINT) AS malfunction_count
  FROM sensor_readings
  WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT * FROM inc
UNION ALL
SELECT t.* FROM window_stats t
WHERE NOT EXISTS (
  SELECT 1 FROM inc i WHERE i.window_start = t.window_start AND i.sensor_id IS NOT DISTINCT FROM t.sensor_id
)
