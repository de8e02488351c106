SELECT measurement, sensor_id, sensor_type, machine_id, location, time, field,
       arg_max(value, seq) AS value, max(seq) AS seq, arg_max(date, seq) AS date
FROM stored_points GROUP BY ALL
