-- Fleet battery summary of the raw slice as one-decimal text.
SELECT printf('%.1f', avg(b)) AS battery_mean_text, printf('%.1f', min(b)) AS battery_min_text,
       printf('%.1f', max(b)) AS battery_max_text
FROM (
  SELECT CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END AS b
  FROM sensor_readings
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
)
HAVING count(*) > 0
