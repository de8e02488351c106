SELECT * FROM (
    SELECT a.sensor_type AS type_a, b.sensor_type AS type_b, count(*) AS buckets,
           CASE WHEN stddev_samp(a.mean) * stddev_samp(b.mean) > 0
                THEN covar_samp(a.mean, b.mean) / (stddev_samp(a.mean) * stddev_samp(b.mean)) END AS corr
    FROM kept a JOIN kept b ON a.bucket = b.bucket
    GROUP BY 1, 2
) WHERE (SELECT count(DISTINCT sensor_type) FROM kept) >= 2
