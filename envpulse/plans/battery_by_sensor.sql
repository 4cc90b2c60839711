-- Sum of battery readings per sensor over the raw slice, NaN skipped.
SELECT sensor_id, sum(CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END) AS battery_sum
FROM sensor_readings
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
GROUP BY sensor_id
