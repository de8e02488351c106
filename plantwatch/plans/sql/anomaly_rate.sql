SELECT count(*) AS records, count(*) FILTER (WHERE is_anomaly) AS anomalies,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) END AS rate_pct
FROM readings
