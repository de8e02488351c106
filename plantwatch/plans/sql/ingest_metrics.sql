SELECT count(*) FILTER (WHERE writer_reason IS NULL) AS written,
       count(*) FILTER (WHERE writer_reason IS NOT NULL) AS errors,
       max(arrival) FILTER (WHERE writer_reason IS NULL) AS last_write,
       count(*) FILTER (WHERE writer_reason IS NULL AND potential_flag) AS anomalous_written,
       count(*) FILTER (WHERE writer_reason IS NOT NULL) > 10 AS error_alarm
FROM writer
