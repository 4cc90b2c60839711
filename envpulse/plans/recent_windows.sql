-- Window slice: stored window rows ending at or after the cutoff.
SELECT * FROM window_stats
WHERE window_end >= TIMESTAMPTZ '2026-03-02 07:50:00+00'
