-- One health line per sensor over all stored readings.
SELECT sensor_id, CAST(count(*) AS BIGINT) AS readings,
       CAST(count_if(status = 'warning') AS BIGINT) AS warnings,
       CAST(count_if(status = 'malfunction') AS BIGINT) AS malfunctions,
       max("timestamp") AS last_seen,
       arg_max_null(status, ("timestamp", id)) FILTER (WHERE "timestamp" IS NOT NULL) AS last_status,
       arg_max_null(battery_level, ("timestamp", id)) FILTER (WHERE "timestamp" IS NOT NULL) AS last_battery
FROM sensor_readings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
