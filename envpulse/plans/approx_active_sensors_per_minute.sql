-- Distinct sensors per one-minute bucket (exact; the job's sketch must stay within 5 %).
SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS minute_start, CAST(count(DISTINCT sensor_id) AS BIGINT) AS active_sensors
FROM sensor_readings
WHERE "timestamp" IS NOT NULL AND sensor_id IS NOT NULL
GROUP BY 1
