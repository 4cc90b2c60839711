-- Stored readings with their UTC event date.
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM sensor_readings
