SELECT reason, count(*) AS messages, count(DISTINCT sensor_key) AS sensors,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM messages WHERE reason IS NOT NULL GROUP BY reason
