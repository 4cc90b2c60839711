-- Stored readings with a battery strictly below 5 marked as malfunctions.
SELECT id, "timestamp", sensor_id, device_type, temperature, humidity, pressure, co2_level, battery_level,
       CASE WHEN battery_level < 5 AND NOT isnan(battery_level) THEN 'malfunction' ELSE status END AS status,
       location_x, location_y
FROM sensor_readings
