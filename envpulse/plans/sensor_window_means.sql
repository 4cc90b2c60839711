-- Unweighted per-sensor mean of each window average over the window slice, NaN skipped.
SELECT sensor_id,
       avg(CASE WHEN isnan(avg_temp) THEN NULL ELSE avg_temp END) AS avg_temp,
       avg(CASE WHEN isnan(avg_humidity) THEN NULL ELSE avg_humidity END) AS avg_humidity,
       avg(CASE WHEN isnan(avg_co2) THEN NULL ELSE avg_co2 END) AS avg_co2,
       avg(CASE WHEN isnan(avg_battery) THEN NULL ELSE avg_battery END) AS avg_battery
FROM window_stats
WHERE window_end >= TIMESTAMPTZ '2026-03-02 07:50:00+00' AND sensor_id IS NOT NULL
GROUP BY sensor_id
