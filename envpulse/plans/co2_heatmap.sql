-- Summed CO2 per one-minute bucket and sensor over the raw slice, NaN skipped.
SELECT to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS bucket_start, sensor_id,
       sum(CASE WHEN isnan(co2_level) THEN NULL ELSE co2_level END) AS co2_sum
FROM sensor_readings
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
GROUP BY 1, 2
