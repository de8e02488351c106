writer AS (
    SELECT m.*,
           CASE WHEN corrupt THEN 'malformed'
                WHEN sensor_id IS NULL THEN 'missing sensor_id'
                WHEN sensor_type IS NULL THEN 'missing sensor_type'
                WHEN NOT value_present THEN 'missing value'
                WHEN unit IS NULL THEN 'missing unit'
                WHEN value IS NULL OR isnan(value) OR isinf(value) THEN 'bad value'
           END AS writer_reason
    FROM messages m
)
