-- Each distinct stored window row once.
SELECT DISTINCT * FROM window_stats
