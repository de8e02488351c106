SELECT sensor_id, CAST(timezone('UTC', arrival) AS DATE) AS day, count(*) AS alerts,
       count(*) FILTER (WHERE alert_level = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE alert_level <> 'CRITICAL') AS warning
FROM alerts GROUP BY ALL
