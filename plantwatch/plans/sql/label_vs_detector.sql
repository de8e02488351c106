SELECT sensor_type, count(*) AS "rows",
       count(*) FILTER (WHERE COALESCE(is_anomaly, false) AND potential_anomaly) AS both,
       count(*) FILTER (WHERE COALESCE(is_anomaly, false) AND NOT potential_anomaly) AS label_only,
       count(*) FILTER (WHERE NOT COALESCE(is_anomaly, false) AND potential_anomaly) AS detector_only,
       count(*) FILTER (WHERE NOT COALESCE(is_anomaly, false) AND NOT potential_anomaly) AS neither
FROM detected GROUP BY sensor_type
