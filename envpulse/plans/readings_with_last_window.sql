-- For each reading, the latest window end of its sensor up to its time, and the greatest averages stored for that window.
WITH ends AS (
    SELECT sensor_id, window_end, max(avg_temp) FILTER (NOT isnan(avg_temp)) AS temp, max(avg_co2) FILTER (NOT isnan(avg_co2)) AS co2
    FROM window_stats WHERE sensor_id IS NOT NULL GROUP BY ALL
)
SELECT r.id, r.sensor_id, r."timestamp", r.temperature, r.co2_level,
       e.window_end AS last_window_end, e.temp AS last_avg_temp, e.co2 AS last_avg_co2
FROM (SELECT * FROM sensor_readings WHERE "timestamp" IS NOT NULL AND sensor_id IS NOT NULL) r
ASOF LEFT JOIN ends e ON r.sensor_id = e.sensor_id AND r."timestamp" >= e.window_end
