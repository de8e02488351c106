WITH latest AS (
    SELECT arg_max(date, seq) AS date
    FROM stored_points GROUP BY measurement, sensor_id, sensor_type, machine_id, location, time, field
),
counts AS (
    SELECT date, 1 AS writes, 0 AS kept FROM stored_points
    UNION ALL SELECT date, 0, 1 FROM latest
)
SELECT date, sum(writes)::BIGINT AS writes, sum(kept)::BIGINT AS kept, sum(writes - kept)::BIGINT AS dropped
FROM counts GROUP BY date
