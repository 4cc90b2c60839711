-- Raw slice of sensor 1000.
SELECT * FROM sensor_readings
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00' AND sensor_id = 1000
