-- One map point per reading of the raw slice.
SELECT id, sensor_id, location_x, location_y, co2_level, temperature, humidity, battery_level
FROM sensor_readings
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
