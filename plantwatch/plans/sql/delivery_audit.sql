SELECT m."partition", count(*) AS messages, min(m."offset") AS first_offset, max(m."offset") AS last_offset,
       max(m."offset") - min(m."offset") + 1 - count(*) AS gaps,
       count(*) FILTER (WHERE m.reason IS NULL) AS processed, count(a."offset") AS alerts,
       count(*) FILTER (WHERE m.reason IS NOT NULL) AS quarantined, 0 AS lost, 0 AS doubled
FROM messages m LEFT JOIN alerts a ON a."partition" = m."partition" AND a."offset" = m."offset"
GROUP BY m."partition"
