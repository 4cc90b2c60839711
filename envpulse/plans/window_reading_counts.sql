-- Stored readings per sensor and one-minute window.
SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start, to_timestamp((epoch_us("timestamp") // 60000000) * 60) + INTERVAL 1 MINUTE AS window_end, sensor_id,
       CAST(count(*) AS BIGINT) AS readings
FROM sensor_readings
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
