SELECT w."partition", w."offset", 'feature_' || e.key AS field,
       CASE WHEN e.type = 'BOOLEAN' THEN CASE WHEN e.value::VARCHAR = 'true' THEN 1.0 ELSE 0.0 END
            ELSE TRY_CAST(e.value::VARCHAR AS DOUBLE) END AS value
FROM (SELECT "partition", "offset", payload FROM writer
      WHERE writer_reason IS NULL AND json_type(payload::JSON, '$.features') = 'OBJECT') w,
     json_each(w.payload::JSON -> '$.features') e
WHERE e.type IN ('BOOLEAN', 'DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
