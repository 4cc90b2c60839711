-- Raw slice: readings stamped at or after the cutoff (as_of 08:00 minus 10 minutes), no upper bound.
SELECT * FROM sensor_readings
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
