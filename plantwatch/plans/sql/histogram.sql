SELECT g.sensor_type, b.bin,
       g.lo + (b.bin - 1) * g.w AS lower,
       CASE WHEN b.bin = 30 THEN g.hi ELSE g.lo + b.bin * g.w END AS upper,
       COALESCE(c.n, 0) AS count
FROM value_bounds g
CROSS JOIN (SELECT CAST(k AS INT) AS bin FROM range(1, 31) t(k)) b
LEFT JOIN (
    SELECT r.sensor_type,
           CAST(1 + len(list_filter(range(1, 30), lambda k: r.value >= g.lo + k * g.w)) AS INT) AS bin,
           count(*) AS n
    FROM readings r JOIN value_bounds g ON r.sensor_type = g.sensor_type
    WHERE r.value IS NOT NULL
    GROUP BY 1, 2
) c ON g.sensor_type = c.sensor_type AND b.bin = c.bin
