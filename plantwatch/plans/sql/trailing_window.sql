SELECT "partition", "offset", sensor_id, time, CAST(count(*) OVER w AS INT) AS n,
       list({'time': time, 'value': value}) OVER w AS "window"
FROM readings WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY time, arrival, "partition", "offset" ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
