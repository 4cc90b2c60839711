-- Distances of all silent devices to all reporting ones; the nearest stays.
WITH devices AS (
    SELECT sensor_id, location_x, location_y, max("timestamp") AS last_seen
    FROM sensor_readings
    WHERE "timestamp" IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(location_x) AND isfinite(location_y)
    GROUP BY ALL
), pairs AS (
    SELECT s.*, r.sensor_id AS nearest_sensor_id, r.location_x AS nearest_x, r.location_y AS nearest_y,
           sqrt((s.location_x - r.location_x) * (s.location_x - r.location_x)
                + (s.location_y - r.location_y) * (s.location_y - r.location_y)) AS distance
    FROM (SELECT * FROM devices WHERE last_seen < TIMESTAMPTZ '2026-03-02 07:50:00+00') s
    LEFT JOIN (SELECT * FROM devices WHERE last_seen >= TIMESTAMPTZ '2026-03-02 07:50:00+00') r ON true
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY sensor_id, location_x, location_y
                           ORDER BY distance, nearest_sensor_id, nearest_x, nearest_y) = 1
