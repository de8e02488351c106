WITH judged AS (
    SELECT w."partition", w."offset", w.sensor_id, w.sensor_type, w.value,
           CASE WHEN json_type(w.payload::JSON, '$.threshold') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
                THEN CAST(json_extract_string(w.payload, '$.threshold') AS DOUBLE) END AS old_threshold,
           r.threshold, w.potential_flag AS old_verdict, COALESCE(w.value > r.threshold, false) AS verdict
    FROM writer w LEFT JOIN rules r ON w.sensor_type = r.sensor_type
    WHERE w.writer_reason IS NULL
)
SELECT *, CASE WHEN verdict THEN CASE WHEN value > 1.5 * threshold THEN 'CRITICAL' ELSE 'WARNING' END END AS alert_level
FROM judged WHERE old_threshold IS DISTINCT FROM threshold OR old_verdict <> verdict
