-- Warnings per sensor over the window slice and each sensor's share of all warnings.
WITH s AS (
  SELECT sensor_id, CAST(sum(warning_count) AS BIGINT) AS warning_count
  FROM window_stats
  WHERE window_end >= TIMESTAMPTZ '2026-03-02 07:50:00+00' AND sensor_id IS NOT NULL
  GROUP BY sensor_id
)
SELECT sensor_id, warning_count,
       CASE WHEN sum(warning_count) OVER () = 0 THEN NULL
            ELSE warning_count / CAST(sum(warning_count) OVER () AS DOUBLE) END AS share
FROM s
