-- One-minute window statistics after a battery strictly below 5 marks the reading as a malfunction.
WITH r AS (
  SELECT *, CASE WHEN battery_level < 5 AND NOT isnan(battery_level) THEN 'malfunction' ELSE status END AS st
  FROM sensor_readings
  WHERE "timestamp" IS NOT NULL
)
SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start, to_timestamp((epoch_us("timestamp") // 60000000) * 60) + INTERVAL 1 MINUTE AS window_end, sensor_id,
       avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(co2_level) AS avg_co2,
       avg(battery_level) AS avg_battery,
       CAST(count_if(st = 'warning') AS BIGINT) AS warning_count,
       CAST(count_if(st = 'malfunction') AS BIGINT) AS malfunction_count
FROM r
GROUP BY 1, 2, 3
