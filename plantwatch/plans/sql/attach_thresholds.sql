SELECT "partition", "offset", sensor_type, threshold FROM detected
