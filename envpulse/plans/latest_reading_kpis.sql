-- Sensor 1000's newest reading in the raw slice as fixed-point text.
SELECT id, sensor_id,
       CASE WHEN isnan(temperature) THEN NULL ELSE printf('%.1f', temperature) END AS temperature_text,
       CASE WHEN isnan(humidity) THEN NULL ELSE printf('%.1f', humidity) END AS humidity_text,
       CASE WHEN isnan(pressure) THEN NULL ELSE printf('%.2f', pressure) END AS pressure_text,
       CASE WHEN isnan(co2_level) THEN NULL ELSE printf('%.0f', co2_level) END AS co2_text,
       CASE WHEN isnan(battery_level) THEN NULL ELSE printf('%.1f', battery_level) END AS battery_text
FROM (
  SELECT * FROM sensor_readings
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 07:50:00+00' AND sensor_id = 1000
  ORDER BY "timestamp" DESC, id DESC
  LIMIT 1
)
