SELECT a.bucket, a.sensor_type AS type_a, b.sensor_type AS type_b, a.mean AS a_mean, b.mean AS b_mean
FROM kept a JOIN kept b ON a.bucket = b.bucket
WHERE a.sensor_type = (SELECT min(sensor_type) FROM kept)
  AND b.sensor_type = (SELECT min(sensor_type) FROM kept WHERE sensor_type > (SELECT min(sensor_type) FROM kept))
