-- Malfunctions per sensor over the window slice and each sensor's share of all malfunctions.
WITH s AS (
  SELECT sensor_id, CAST(sum(malfunction_count) AS BIGINT) AS malfunction_count
  FROM window_stats
  WHERE window_end >= TIMESTAMPTZ '2026-03-02 07:50:00+00' AND sensor_id IS NOT NULL
  GROUP BY sensor_id
)
SELECT sensor_id, malfunction_count,
       CASE WHEN sum(malfunction_count) OVER () = 0 THEN NULL
            ELSE malfunction_count / CAST(sum(malfunction_count) OVER () AS DOUBLE) END AS share
FROM s
