-- Fleet battery mean, minimum and maximum over the raw slice, NaN skipped; no row for an empty slice.
SELECT avg(b) AS battery_mean, min(b) AS battery_min, max(b) AS battery_max
FROM (
  SELECT CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END AS b
  FROM sensor_readings
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
)
HAVING count(*) > 0
