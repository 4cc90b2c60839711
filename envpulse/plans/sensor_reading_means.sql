-- Per-sensor reading counts and means of the raw measures, NaN skipped.
SELECT sensor_id, CAST(count(*) AS BIGINT) AS readings,
       avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS avg_temperature,
       avg(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) AS avg_humidity,
       avg(CASE WHEN isnan(co2_level) THEN NULL ELSE co2_level END) AS avg_co2,
       avg(CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END) AS avg_battery
FROM sensor_readings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
