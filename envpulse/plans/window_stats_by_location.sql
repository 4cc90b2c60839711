-- One-minute window statistics per sensor and reported position.
SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us("timestamp") // 60000000) * 60) + INTERVAL 1 MINUTE AS window_end,
       sensor_id, location_x, location_y,
       avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(co2_level) AS avg_co2,
       avg(battery_level) AS avg_battery,
       CAST(count_if(status = 'warning') AS BIGINT) AS warning_count,
       CAST(count_if(status = 'malfunction') AS BIGINT) AS malfunction_count
FROM sensor_readings
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
