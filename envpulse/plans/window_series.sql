-- Window slice as trends, by window end then sensor id with NULL last.
SELECT window_end, sensor_id, avg_temp, avg_humidity, avg_co2
FROM window_stats
WHERE window_end >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
ORDER BY window_end, sensor_id NULLS LAST
