-- Window slice of sensor 1000.
SELECT * FROM window_stats
WHERE window_end >= TIMESTAMPTZ '2026-03-02 07:50:00+00' AND sensor_id = 1000
