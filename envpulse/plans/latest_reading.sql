-- Newest reading of the raw slice, ties to the greater id.
SELECT * FROM sensor_readings
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
ORDER BY "timestamp" DESC, id DESC
LIMIT 1
