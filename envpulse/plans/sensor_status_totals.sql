-- Per-sensor counts of each valid status over all stored readings.
SELECT sensor_id, CAST(count(*) AS BIGINT) AS readings,
       CAST(count_if(status = 'normal') AS BIGINT) AS normal_count,
       CAST(count_if(status = 'warning') AS BIGINT) AS warning_count,
       CAST(count_if(status = 'malfunction') AS BIGINT) AS malfunction_count
FROM sensor_readings
GROUP BY sensor_id
