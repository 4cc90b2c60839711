-- Every stored sensor id, ascending, NULL last.
SELECT DISTINCT sensor_id FROM sensor_readings ORDER BY sensor_id NULLS LAST
