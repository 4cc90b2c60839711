-- Per-sensor least-squares line of battery level against hours since 2026-03-02 00:00 UTC.
WITH p AS (
  SELECT sensor_id, "timestamp",
         (epoch_us("timestamp") - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 3.6e9 AS x,
         battery_level AS y
  FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND "timestamp" IS NOT NULL AND battery_level IS NOT NULL
    AND NOT isnan(battery_level) AND NOT isinf(battery_level)
), f AS (
  SELECT sensor_id, CAST(count(*) AS BIGINT) AS points, regr_slope(y, x) AS slope_per_hour,
         regr_intercept(y, x) AS intercept
  FROM p GROUP BY sensor_id HAVING min("timestamp") < max("timestamp")
)
SELECT sensor_id, points, slope_per_hour, intercept,
       CASE WHEN slope_per_hour < 0 THEN (5 - intercept) / slope_per_hour END AS low_at_hours
FROM f
