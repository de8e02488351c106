SELECT "partition", "offset", time, CAST(hour(timezone('UTC', time)) AS INT) AS hour,
       CAST(minute(timezone('UTC', time)) AS INT) AS minute
FROM readings
