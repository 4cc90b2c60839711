-- Stored against recomputed windows: copies, distinct versions and an outcome per (window_start, sensor_id).
WITH rec AS (
  SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS window_start, sensor_id,
         avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(co2_level) AS avg_co2,
         avg(battery_level) AS avg_battery,
         count_if(status = 'warning') AS warning_count, count_if(status = 'malfunction') AS malfunction_count
  FROM sensor_readings
  WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2
), v AS (
  SELECT window_start, window_end, sensor_id, avg_temp, avg_humidity, avg_co2, avg_battery,
         warning_count, malfunction_count, count(*) AS copies
  FROM window_stats GROUP BY ALL
), k AS (
  SELECT window_start, sensor_id, sum(copies) AS stored_rows, count(*) AS stored_versions,
         any_value(avg_temp) AS avg_temp, any_value(avg_humidity) AS avg_humidity,
         any_value(avg_co2) AS avg_co2, any_value(avg_battery) AS avg_battery,
         any_value(warning_count) AS warning_count, any_value(malfunction_count) AS malfunction_count
  FROM v GROUP BY 1, 2
), j AS (
  SELECT k.window_start AS k_start, k.sensor_id AS k_sensor, r.window_start AS r_start, r.sensor_id AS r_sensor,
         k.stored_rows, k.stored_versions,
         k.warning_count = r.warning_count AND k.malfunction_count = r.malfunction_count
         AND ((k.avg_temp IS NULL AND r.avg_temp IS NULL) OR (isnan(k.avg_temp) AND isnan(r.avg_temp))
              OR abs(k.avg_temp - r.avg_temp) <= 1e-9 * greatest(abs(k.avg_temp), abs(r.avg_temp)))
         AND ((k.avg_humidity IS NULL AND r.avg_humidity IS NULL) OR (isnan(k.avg_humidity) AND isnan(r.avg_humidity))
              OR abs(k.avg_humidity - r.avg_humidity) <= 1e-9 * greatest(abs(k.avg_humidity), abs(r.avg_humidity)))
         AND ((k.avg_co2 IS NULL AND r.avg_co2 IS NULL) OR (isnan(k.avg_co2) AND isnan(r.avg_co2))
              OR abs(k.avg_co2 - r.avg_co2) <= 1e-9 * greatest(abs(k.avg_co2), abs(r.avg_co2)))
         AND ((k.avg_battery IS NULL AND r.avg_battery IS NULL) OR (isnan(k.avg_battery) AND isnan(r.avg_battery))
              OR abs(k.avg_battery - r.avg_battery) <= 1e-9 * greatest(abs(k.avg_battery), abs(r.avg_battery)))
         AS same
  FROM k FULL OUTER JOIN rec r
    ON k.window_start = r.window_start AND k.sensor_id IS NOT DISTINCT FROM r.sensor_id
)
SELECT coalesce(k_start, r_start) AS window_start,
       CASE WHEN r_start IS NULL THEN k_sensor ELSE r_sensor END AS sensor_id,
       CAST(coalesce(stored_rows, 0) AS BIGINT) AS stored_rows,
       CAST(coalesce(stored_versions, 0) AS BIGINT) AS stored_versions,
       CASE WHEN r_start IS NULL THEN 'only_stored'
            WHEN k_start IS NULL THEN 'only_recomputed'
            WHEN stored_versions = 1 AND coalesce(same, false) THEN 'match'
            ELSE 'differs' END AS outcome
FROM j
