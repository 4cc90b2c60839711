-- One row per group of readings equal in every column but id: the smallest id.
SELECT min(id) AS id, "timestamp", sensor_id, device_type, temperature, humidity, pressure, co2_level,
       battery_level, status, location_x, location_y
FROM sensor_readings
GROUP BY ALL
