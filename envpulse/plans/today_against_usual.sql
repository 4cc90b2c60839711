-- Today's mean from 06:00 to 08:00 UTC beside mean and spread of the same hours' daily means before.
WITH stored AS (
    SELECT CAST(sensor_id AS BIGINT) AS sensor_id, location_x, location_y, "timestamp", unnest([
        {'metric': 'temperature', 'value': temperature}, {'metric': 'co2_level', 'value': co2_level}], recursive := true)
    FROM sensor_readings WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-02'
), past AS (
    SELECT sensor_id, location_x, location_y, "timestamp", unnest([
        {'metric': 'temperature', 'value': temperature}, {'metric': 'co2_level', 'value': co2_level}], recursive := true)
    FROM reading_history WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) < DATE '2026-03-02'
), today AS (
    SELECT sensor_id, location_x, location_y, metric, avg(value) AS today_mean
    FROM stored WHERE hour("timestamp" AT TIME ZONE 'UTC') IN (6, 7) AND isfinite(value) GROUP BY ALL
), days AS (
    SELECT sensor_id, location_x, location_y, metric, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, avg(value) AS value
    FROM past WHERE hour("timestamp" AT TIME ZONE 'UTC') IN (6, 7) AND isfinite(value) GROUP BY ALL
), usual AS (
    SELECT sensor_id, location_x, location_y, metric, count(*) AS days, avg(value) AS usual_mean, stddev_samp(value) AS usual_sd
    FROM days GROUP BY ALL
)
SELECT sensor_id, location_x, location_y, metric, today_mean, days, usual_mean, usual_sd
FROM today JOIN usual USING (sensor_id, location_x, location_y, metric)
WHERE days >= 2 AND isfinite(location_x) AND isfinite(location_y)
