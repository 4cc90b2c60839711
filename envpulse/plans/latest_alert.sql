-- Alert raised by the newest reading of the raw slice.
SELECT sensor_id, status, CASE status WHEN 'warning' THEN 'WARNING' ELSE 'PANNE' END AS label
FROM (
  SELECT * FROM sensor_readings
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
  ORDER BY "timestamp" DESC, id DESC
  LIMIT 1
) WHERE status IN ('warning', 'malfunction')
