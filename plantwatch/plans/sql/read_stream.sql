SELECT "partition", "offset", arrival, sensor_key, payload FROM raw_unique
