WITH heard AS (
    SELECT *, lag(arrival) OVER (PARTITION BY sensor_id ORDER BY arrival, "partition", "offset") AS silent_from
    FROM messages WHERE sensor_id IS NOT NULL
),
measured AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY sensor_id, time ORDER BY arrival, "partition", "offset") = 1
),
ended AS (
    SELECT * FROM heard WHERE arrival > silent_from + INTERVAL 1 DAY
)
SELECT e.sensor_id, e.silent_from, e.arrival AS silent_until, count(m.sensor_id) AS recovered
FROM ended e LEFT JOIN measured m
  ON m.sensor_id = e.sensor_id AND m.time > e.silent_from AND m.time < e.arrival
 AND (m.arrival, m."partition", m."offset") > (e.arrival, e."partition", e."offset")
GROUP BY ALL
UNION ALL
SELECT sensor_id, max(arrival), NULL, 0 FROM heard
GROUP BY sensor_id HAVING (SELECT max(arrival) FROM messages) > max(arrival) + INTERVAL 1 DAY
