-- Pearson matrix of the raw measures over all stored readings, pairwise complete rows, NaN skipped.
WITH s AS (
  SELECT CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(co2_level) THEN NULL ELSE co2_level END AS co2_level,
         CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END AS battery_level
  FROM sensor_readings
)
SELECT 'temperature' AS metric_x, 'temperature' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE temperature IS NOT NULL AND temperature IS NOT NULL) >= 2
             AND var_pop(temperature) FILTER (WHERE temperature IS NOT NULL AND temperature IS NOT NULL) > 0
             AND var_pop(temperature) FILTER (WHERE temperature IS NOT NULL AND temperature IS NOT NULL) > 0
            THEN 1.0 END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'temperature' AS metric_x, 'humidity' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) >= 2
             AND var_pop(temperature) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) > 0
             AND var_pop(humidity) FILTER (WHERE temperature IS NOT NULL AND humidity IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(humidity, temperature))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'temperature' AS metric_x, 'co2_level' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE temperature IS NOT NULL AND co2_level IS NOT NULL) >= 2
             AND var_pop(temperature) FILTER (WHERE temperature IS NOT NULL AND co2_level IS NOT NULL) > 0
             AND var_pop(co2_level) FILTER (WHERE temperature IS NOT NULL AND co2_level IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(co2_level, temperature))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'temperature' AS metric_x, 'battery_level' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE temperature IS NOT NULL AND battery_level IS NOT NULL) >= 2
             AND var_pop(temperature) FILTER (WHERE temperature IS NOT NULL AND battery_level IS NOT NULL) > 0
             AND var_pop(battery_level) FILTER (WHERE temperature IS NOT NULL AND battery_level IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(battery_level, temperature))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'humidity' AS metric_x, 'temperature' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE humidity IS NOT NULL AND temperature IS NOT NULL) >= 2
             AND var_pop(humidity) FILTER (WHERE humidity IS NOT NULL AND temperature IS NOT NULL) > 0
             AND var_pop(temperature) FILTER (WHERE humidity IS NOT NULL AND temperature IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(temperature, humidity))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'humidity' AS metric_x, 'humidity' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE humidity IS NOT NULL AND humidity IS NOT NULL) >= 2
             AND var_pop(humidity) FILTER (WHERE humidity IS NOT NULL AND humidity IS NOT NULL) > 0
             AND var_pop(humidity) FILTER (WHERE humidity IS NOT NULL AND humidity IS NOT NULL) > 0
            THEN 1.0 END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'humidity' AS metric_x, 'co2_level' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE humidity IS NOT NULL AND co2_level IS NOT NULL) >= 2
             AND var_pop(humidity) FILTER (WHERE humidity IS NOT NULL AND co2_level IS NOT NULL) > 0
             AND var_pop(co2_level) FILTER (WHERE humidity IS NOT NULL AND co2_level IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(co2_level, humidity))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'humidity' AS metric_x, 'battery_level' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE humidity IS NOT NULL AND battery_level IS NOT NULL) >= 2
             AND var_pop(humidity) FILTER (WHERE humidity IS NOT NULL AND battery_level IS NOT NULL) > 0
             AND var_pop(battery_level) FILTER (WHERE humidity IS NOT NULL AND battery_level IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(battery_level, humidity))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'co2_level' AS metric_x, 'temperature' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE co2_level IS NOT NULL AND temperature IS NOT NULL) >= 2
             AND var_pop(co2_level) FILTER (WHERE co2_level IS NOT NULL AND temperature IS NOT NULL) > 0
             AND var_pop(temperature) FILTER (WHERE co2_level IS NOT NULL AND temperature IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(temperature, co2_level))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'co2_level' AS metric_x, 'humidity' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE co2_level IS NOT NULL AND humidity IS NOT NULL) >= 2
             AND var_pop(co2_level) FILTER (WHERE co2_level IS NOT NULL AND humidity IS NOT NULL) > 0
             AND var_pop(humidity) FILTER (WHERE co2_level IS NOT NULL AND humidity IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(humidity, co2_level))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'co2_level' AS metric_x, 'co2_level' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE co2_level IS NOT NULL AND co2_level IS NOT NULL) >= 2
             AND var_pop(co2_level) FILTER (WHERE co2_level IS NOT NULL AND co2_level IS NOT NULL) > 0
             AND var_pop(co2_level) FILTER (WHERE co2_level IS NOT NULL AND co2_level IS NOT NULL) > 0
            THEN 1.0 END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'co2_level' AS metric_x, 'battery_level' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE co2_level IS NOT NULL AND battery_level IS NOT NULL) >= 2
             AND var_pop(co2_level) FILTER (WHERE co2_level IS NOT NULL AND battery_level IS NOT NULL) > 0
             AND var_pop(battery_level) FILTER (WHERE co2_level IS NOT NULL AND battery_level IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(battery_level, co2_level))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'battery_level' AS metric_x, 'temperature' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE battery_level IS NOT NULL AND temperature IS NOT NULL) >= 2
             AND var_pop(battery_level) FILTER (WHERE battery_level IS NOT NULL AND temperature IS NOT NULL) > 0
             AND var_pop(temperature) FILTER (WHERE battery_level IS NOT NULL AND temperature IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(temperature, battery_level))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'battery_level' AS metric_x, 'humidity' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE battery_level IS NOT NULL AND humidity IS NOT NULL) >= 2
             AND var_pop(battery_level) FILTER (WHERE battery_level IS NOT NULL AND humidity IS NOT NULL) > 0
             AND var_pop(humidity) FILTER (WHERE battery_level IS NOT NULL AND humidity IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(humidity, battery_level))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'battery_level' AS metric_x, 'co2_level' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE battery_level IS NOT NULL AND co2_level IS NOT NULL) >= 2
             AND var_pop(battery_level) FILTER (WHERE battery_level IS NOT NULL AND co2_level IS NOT NULL) > 0
             AND var_pop(co2_level) FILTER (WHERE battery_level IS NOT NULL AND co2_level IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(co2_level, battery_level))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'battery_level' AS metric_x, 'battery_level' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE battery_level IS NOT NULL AND battery_level IS NOT NULL) >= 2
             AND var_pop(battery_level) FILTER (WHERE battery_level IS NOT NULL AND battery_level IS NOT NULL) > 0
             AND var_pop(battery_level) FILTER (WHERE battery_level IS NOT NULL AND battery_level IS NOT NULL) > 0
            THEN 1.0 END AS corr
FROM s HAVING count(*) > 0
