-- Alerts of a device in time order; one that follows its predecessor by more than five minutes opens an incident.
WITH alerts AS (
    SELECT *, lag("timestamp") OVER device AS previous
    FROM sensor_readings
    WHERE status IN ('warning', 'malfunction') AND "timestamp" IS NOT NULL AND sensor_id IS NOT NULL
    WINDOW device AS (PARTITION BY sensor_id, location_x, location_y ORDER BY "timestamp", id)
), numbered AS (
    SELECT *, sum(CASE WHEN "timestamp" > previous + INTERVAL 5 MINUTE THEN 1 ELSE 0 END) OVER (
        PARTITION BY sensor_id, location_x, location_y ORDER BY "timestamp", id) AS incident
    FROM alerts
)
SELECT sensor_id, location_x, location_y, min("timestamp") AS started, max("timestamp") AS ended,
       CAST(count_if(status = 'warning') AS BIGINT) AS warnings,
       CAST(count_if(status = 'malfunction') AS BIGINT) AS malfunctions,
       max(temperature) FILTER (NOT isnan(temperature)) AS max_temperature,
       max(co2_level) FILTER (NOT isnan(co2_level)) AS max_co2
FROM numbered
GROUP BY sensor_id, location_x, location_y, incident
