-- Severity of every status in the raw slice.
SELECT id, "timestamp", sensor_id, status,
       CAST(CASE status WHEN 'normal' THEN 0 WHEN 'warning' THEN 1 WHEN 'malfunction' THEN 2 END AS INTEGER)
         AS status_numeric
FROM sensor_readings
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
