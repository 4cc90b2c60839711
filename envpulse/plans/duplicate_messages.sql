-- Payloads received more than once, with copies and first and last arrival.
SELECT decode(value) AS value, CAST(count(*) AS BIGINT) AS copies,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM sensor_messages
GROUP BY value
HAVING count(*) >= 2
