current AS (
    SELECT measurement, sensor_id, sensor_type, machine_id, location, time, field,
           arg_max(value, seq) AS value, max(seq) AS seq, arg_max(date, seq) AS date
    FROM stored_points GROUP BY measurement, sensor_id, sensor_type, machine_id, location, time, field
),
pivoted AS (
    SELECT sensor_id, sensor_type, machine_id, location, time,
           max(value) FILTER (WHERE field = 'value') AS value,
           max(value) FILTER (WHERE field = 'is_anomaly') <> 0 AS is_anomaly,
           max(value) FILTER (WHERE field = 'potential_anomaly') <> 0 AS potential_anomaly
    FROM current WHERE measurement = 'sensor_measurement'
    GROUP BY sensor_id, sensor_type, machine_id, location, time
)
