-- Per-sensor hourly window statistics over every stored reading.
SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS window_start, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) + INTERVAL 1 HOUR AS window_end, sensor_id,
       avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(co2_level) AS avg_co2,
       avg(battery_level) AS avg_battery,
       CAST(count_if(status = 'warning') AS BIGINT) AS warning_count,
       CAST(count_if(status = 'malfunction') AS BIGINT) AS malfunction_count
FROM sensor_readings
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
