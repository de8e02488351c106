SELECT * FROM current
WHERE measurement = 'sensor_measurement'
  AND time >= TIMESTAMPTZ '2024-06-15 06:00:00+00' AND time < TIMESTAMPTZ '2024-06-15 12:00:00+00'
