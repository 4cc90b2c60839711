-- The ten sensors with the most warnings over the whole window history.
SELECT CAST(row_number() OVER (ORDER BY warning_count DESC, sensor_id) AS INTEGER) AS rank, sensor_id, warning_count
FROM (
  SELECT sensor_id, CAST(sum(warning_count) AS BIGINT) AS warning_count
  FROM window_stats WHERE sensor_id IS NOT NULL GROUP BY sensor_id
)
ORDER BY warning_count DESC, sensor_id
LIMIT 10
