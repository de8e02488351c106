WITH series AS (
    SELECT r.sensor_id, r.sensor_type, r.time, u.threshold, arg_min(r.value, (r.arrival, r."partition", r."offset")) AS value
    FROM readings r JOIN rules u ON r.sensor_type = u.sensor_type
    WHERE r.value IS NOT NULL GROUP BY ALL
),
marked AS (
    SELECT *, value > threshold AS above,
           row_number() OVER (PARTITION BY sensor_id, sensor_type ORDER BY time)
           - row_number() OVER (PARTITION BY sensor_id, sensor_type, value > threshold ORDER BY time) AS island,
           lead(time) OVER (PARTITION BY sensor_id, sensor_type ORDER BY time) AS next_time
    FROM series
)
SELECT sensor_id, sensor_type, min(time) AS start_time, max(time) AS end_time,
       max_by(struct_pack(t := next_time), time).t AS resolved_time,
       count(*) AS alerts, max(value) AS peak,
       CASE WHEN max(value) > 1.5 * any_value(threshold) THEN 'CRITICAL' ELSE 'WARNING' END AS alert_level
FROM marked WHERE above GROUP BY sensor_id, sensor_type, island
