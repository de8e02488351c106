SELECT "partition", "offset", arrival, sensor_key, payload, reason FROM messages WHERE reason IS NOT NULL
