-- Raw slice as time series, in time then id order.
SELECT "timestamp", id, sensor_id, temperature, humidity, co2_level, pressure
FROM sensor_readings
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
ORDER BY "timestamp", id
