SELECT count(*) AS records, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT sensor_id) AS sensors,
       list_sort(list(DISTINCT sensor_type)) AS sensor_types,
       list_sort(list(DISTINCT location)) AS locations
FROM readings
