-- Levels of a device in time order, each with the three before and after it.
WITH levels AS (
    SELECT sensor_id, location_x, location_y, "timestamp", max(battery_level) AS level
    FROM reading_history
    WHERE "timestamp" IS NOT NULL AND sensor_id IS NOT NULL
      AND isfinite(battery_level) AND isfinite(location_x) AND isfinite(location_y)
    GROUP BY ALL
), near AS (
    SELECT *, greatest(lag(level, 1) OVER device, lag(level, 2) OVER device, lag(level, 3) OVER device) AS highest,
           lag(level, 3) OVER device AS third,
           lead(level, 1) OVER device AS next1, lead(level, 2) OVER device AS next2, lead(level, 3) OVER device AS next3
    FROM levels
    WINDOW device AS (PARTITION BY sensor_id, location_x, location_y ORDER BY "timestamp")
)
SELECT sensor_id, location_x, location_y, "timestamp" AS changed_at, highest AS level_before, level AS level_after
FROM near
WHERE third IS NOT NULL AND level - highest >= 10
  AND coalesce(CAST(next1 - highest >= 10 AS INT), 0) + coalesce(CAST(next2 - highest >= 10 AS INT), 0)
      + coalesce(CAST(next3 - highest >= 10 AS INT), 0) >= 2
