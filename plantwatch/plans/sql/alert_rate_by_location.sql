SELECT COALESCE(location, 'unknown') AS location, count(*) AS "rows",
       count(*) FILTER (WHERE potential_anomaly) AS alerts,
       count(*) FILTER (WHERE potential_anomaly AND value > 1.5 * threshold) AS critical,
       100.0 * count(*) FILTER (WHERE potential_anomaly) / count(*) AS alert_pct
FROM detected GROUP BY 1
