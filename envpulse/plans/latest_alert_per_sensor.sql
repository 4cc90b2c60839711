-- Alerts raised by each sensor's own newest reading in the raw slice.
SELECT sensor_id, "timestamp", status, CASE status WHEN 'warning' THEN 'WARNING' ELSE 'PANNE' END AS label
FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY "timestamp" DESC, id DESC) AS rn
  FROM sensor_readings
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00' AND sensor_id IS NOT NULL
) WHERE rn = 1 AND status IN ('warning', 'malfunction')
