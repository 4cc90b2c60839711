-- Pearson matrix of the window averages over the window slice, pairwise complete rows, NaN skipped.
WITH s AS (
  SELECT CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END AS avg_temp,
         CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END AS avg_humidity,
         CASE WHEN isnan(avg_co2) THEN NULL ELSE avg_co2 END AS avg_co2,
         CASE WHEN isnan(avg_battery) THEN NULL ELSE avg_battery END AS avg_battery
  FROM window_stats
  WHERE window_end >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
)
SELECT 'avg_temp' AS metric_x, 'avg_temp' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_temp IS NOT NULL AND avg_temp IS NOT NULL) >= 2
             AND var_pop(avg_temp) FILTER (WHERE avg_temp IS NOT NULL AND avg_temp IS NOT NULL) > 0
             AND var_pop(avg_temp) FILTER (WHERE avg_temp IS NOT NULL AND avg_temp IS NOT NULL) > 0
            THEN 1.0 END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_temp' AS metric_x, 'avg_humidity' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_temp IS NOT NULL AND avg_humidity IS NOT NULL) >= 2
             AND var_pop(avg_temp) FILTER (WHERE avg_temp IS NOT NULL AND avg_humidity IS NOT NULL) > 0
             AND var_pop(avg_humidity) FILTER (WHERE avg_temp IS NOT NULL AND avg_humidity IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_humidity, avg_temp))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_temp' AS metric_x, 'avg_co2' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_temp IS NOT NULL AND avg_co2 IS NOT NULL) >= 2
             AND var_pop(avg_temp) FILTER (WHERE avg_temp IS NOT NULL AND avg_co2 IS NOT NULL) > 0
             AND var_pop(avg_co2) FILTER (WHERE avg_temp IS NOT NULL AND avg_co2 IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_co2, avg_temp))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_temp' AS metric_x, 'avg_battery' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_temp IS NOT NULL AND avg_battery IS NOT NULL) >= 2
             AND var_pop(avg_temp) FILTER (WHERE avg_temp IS NOT NULL AND avg_battery IS NOT NULL) > 0
             AND var_pop(avg_battery) FILTER (WHERE avg_temp IS NOT NULL AND avg_battery IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_battery, avg_temp))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_humidity' AS metric_x, 'avg_temp' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_humidity IS NOT NULL AND avg_temp IS NOT NULL) >= 2
             AND var_pop(avg_humidity) FILTER (WHERE avg_humidity IS NOT NULL AND avg_temp IS NOT NULL) > 0
             AND var_pop(avg_temp) FILTER (WHERE avg_humidity IS NOT NULL AND avg_temp IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_temp, avg_humidity))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_humidity' AS metric_x, 'avg_humidity' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_humidity IS NOT NULL AND avg_humidity IS NOT NULL) >= 2
             AND var_pop(avg_humidity) FILTER (WHERE avg_humidity IS NOT NULL AND avg_humidity IS NOT NULL) > 0
             AND var_pop(avg_humidity) FILTER (WHERE avg_humidity IS NOT NULL AND avg_humidity IS NOT NULL) > 0
            THEN 1.0 END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_humidity' AS metric_x, 'avg_co2' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_humidity IS NOT NULL AND avg_co2 IS NOT NULL) >= 2
             AND var_pop(avg_humidity) FILTER (WHERE avg_humidity IS NOT NULL AND avg_co2 IS NOT NULL) > 0
             AND var_pop(avg_co2) FILTER (WHERE avg_humidity IS NOT NULL AND avg_co2 IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_co2, avg_humidity))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_humidity' AS metric_x, 'avg_battery' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_humidity IS NOT NULL AND avg_battery IS NOT NULL) >= 2
             AND var_pop(avg_humidity) FILTER (WHERE avg_humidity IS NOT NULL AND avg_battery IS NOT NULL) > 0
             AND var_pop(avg_battery) FILTER (WHERE avg_humidity IS NOT NULL AND avg_battery IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_battery, avg_humidity))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_co2' AS metric_x, 'avg_temp' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_co2 IS NOT NULL AND avg_temp IS NOT NULL) >= 2
             AND var_pop(avg_co2) FILTER (WHERE avg_co2 IS NOT NULL AND avg_temp IS NOT NULL) > 0
             AND var_pop(avg_temp) FILTER (WHERE avg_co2 IS NOT NULL AND avg_temp IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_temp, avg_co2))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_co2' AS metric_x, 'avg_humidity' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_co2 IS NOT NULL AND avg_humidity IS NOT NULL) >= 2
             AND var_pop(avg_co2) FILTER (WHERE avg_co2 IS NOT NULL AND avg_humidity IS NOT NULL) > 0
             AND var_pop(avg_humidity) FILTER (WHERE avg_co2 IS NOT NULL AND avg_humidity IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_humidity, avg_co2))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_co2' AS metric_x, 'avg_co2' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_co2 IS NOT NULL AND avg_co2 IS NOT NULL) >= 2
             AND var_pop(avg_co2) FILTER (WHERE avg_co2 IS NOT NULL AND avg_co2 IS NOT NULL) > 0
             AND var_pop(avg_co2) FILTER (WHERE avg_co2 IS NOT NULL AND avg_co2 IS NOT NULL) > 0
            THEN 1.0 END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_co2' AS metric_x, 'avg_battery' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_co2 IS NOT NULL AND avg_battery IS NOT NULL) >= 2
             AND var_pop(avg_co2) FILTER (WHERE avg_co2 IS NOT NULL AND avg_battery IS NOT NULL) > 0
             AND var_pop(avg_battery) FILTER (WHERE avg_co2 IS NOT NULL AND avg_battery IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_battery, avg_co2))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_battery' AS metric_x, 'avg_temp' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_battery IS NOT NULL AND avg_temp IS NOT NULL) >= 2
             AND var_pop(avg_battery) FILTER (WHERE avg_battery IS NOT NULL AND avg_temp IS NOT NULL) > 0
             AND var_pop(avg_temp) FILTER (WHERE avg_battery IS NOT NULL AND avg_temp IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_temp, avg_battery))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_battery' AS metric_x, 'avg_humidity' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_battery IS NOT NULL AND avg_humidity IS NOT NULL) >= 2
             AND var_pop(avg_battery) FILTER (WHERE avg_battery IS NOT NULL AND avg_humidity IS NOT NULL) > 0
             AND var_pop(avg_humidity) FILTER (WHERE avg_battery IS NOT NULL AND avg_humidity IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_humidity, avg_battery))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_battery' AS metric_x, 'avg_co2' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_battery IS NOT NULL AND avg_co2 IS NOT NULL) >= 2
             AND var_pop(avg_battery) FILTER (WHERE avg_battery IS NOT NULL AND avg_co2 IS NOT NULL) > 0
             AND var_pop(avg_co2) FILTER (WHERE avg_battery IS NOT NULL AND avg_co2 IS NOT NULL) > 0
            THEN greatest(-1.0, least(1.0, corr(avg_co2, avg_battery))) END AS corr
FROM s HAVING count(*) > 0
UNION ALL
SELECT 'avg_battery' AS metric_x, 'avg_battery' AS metric_y,
       CASE WHEN count(*) FILTER (WHERE avg_battery IS NOT NULL AND avg_battery IS NOT NULL) >= 2
             AND var_pop(avg_battery) FILTER (WHERE avg_battery IS NOT NULL AND avg_battery IS NOT NULL) > 0
             AND var_pop(avg_battery) FILTER (WHERE avg_battery IS NOT NULL AND avg_battery IS NOT NULL) > 0
            THEN 1.0 END AS corr
FROM s HAVING count(*) > 0
