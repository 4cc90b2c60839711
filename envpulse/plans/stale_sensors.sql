-- Known sensors with no reading at or after the cutoff, with their last time over all history.
SELECT sensor_id, max("timestamp") AS last_seen
FROM sensor_readings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
HAVING count_if("timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00') = 0
