SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, sensor_id) AS INT) AS rank, sensor_id,
           count(*) AS alerts, count(*) FILTER (WHERE alert_level = 'CRITICAL') AS critical
    FROM alerts GROUP BY sensor_id
) WHERE rank <= 20
