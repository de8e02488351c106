WITH stored AS (
    SELECT *, COALESCE(time, TIMESTAMPTZ '2024-07-01 00:00:00+00') AS point_time
    FROM detected WHERE unit IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
),
fields AS (
    SELECT *, 'value' AS field, value AS v FROM stored
    UNION ALL
    SELECT *, 'is_anomaly', CASE WHEN is_anomaly THEN 1.0 ELSE 0.0 END FROM stored
    UNION ALL
    SELECT *, 'potential_anomaly', CASE WHEN potential_anomaly THEN 1.0 ELSE 0.0 END FROM stored
),
points AS (
    SELECT 'sensor_measurement' AS measurement, sensor_id, sensor_type, COALESCE(machine_id, 'unknown') AS machine_id,
           COALESCE(location, 'unknown') AS location, point_time, field, v, arrival, "partition", "offset"
    FROM fields
)
SELECT measurement, sensor_id, sensor_type, machine_id, location, point_time AS time, field,
       arg_max(v, (arrival, "partition", "offset")) AS value, CAST(timezone('UTC', point_time) AS DATE) AS date
FROM points GROUP BY measurement, sensor_id, sensor_type, machine_id, location, point_time, field
