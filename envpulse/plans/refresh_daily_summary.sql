-- One summary of the whole history; dates with a row stored since 16 February belong to the second run.
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date, sensor_id, location_x, location_y,
       count(*) AS readings, CAST(count_if(status = 'warning') AS BIGINT) AS warnings,
       CAST(count_if(status = 'malfunction') AS BIGINT) AS malfunctions,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature, avg(co2_level) FILTER (isfinite(co2_level)) AS avg_co2,
       min(battery_level) FILTER (isfinite(battery_level)) AS min_battery,
       CAST(CASE WHEN event_date IN (
           SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) FROM reading_history
           WHERE stored_at >= TIMESTAMPTZ '2026-02-16 00:00:00+00' AND "timestamp" IS NOT NULL) THEN 2 ELSE 1 END AS INT) AS run
FROM reading_history WHERE "timestamp" IS NOT NULL
GROUP BY ALL
