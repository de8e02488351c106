-- The report sections over readings, one statement per metric.
WITH r_overview AS (
    SELECT count(*) AS records, count(DISTINCT sensor_id) AS sensors, count(DISTINCT sensor_type) AS types,
           count(DISTINCT location) AS locations, epoch_us(min(time)) / 1e6 AS first_time,
           epoch_us(max(time)) / 1e6 AS last_time
    FROM readings
), r_stats AS (
    SELECT sensor_type, count(*) AS "rows", avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
           max(value) AS max, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM readings GROUP BY sensor_type
), r_rate AS (
    SELECT count(*) FILTER (WHERE is_anomaly) AS anomalies,
           CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) END AS rate_pct
    FROM readings
), r_shares AS (
    SELECT sensor_type, count(*) AS anomalies, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM readings WHERE is_anomaly GROUP BY sensor_type
), r_hourly AS (
    SELECT sensor_type, CAST(hour(timezone('UTC', time)) AS INT) AS hour, avg(value) AS mean, max(value) AS max,
           count(value) AS count
    FROM readings GROUP BY 1, 2
), r_peak AS (
    SELECT sensor_type, arg_max(hour, (mean, -hour)) AS peak_hour, max(mean) AS mean
    FROM r_hourly WHERE mean IS NOT NULL GROUP BY sensor_type
), r_busiest AS (
    SELECT sensor_type, arg_max(hour, (count, -hour)) AS busiest_hour, max(count) AS count
    FROM r_hourly GROUP BY sensor_type
)
SELECT 'overview' AS section, CAST(NULL AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'records' AS metric, CAST(records AS DOUBLE) AS value FROM r_overview
UNION ALL
SELECT 'overview' AS section, CAST(NULL AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'sensors' AS metric, CAST(sensors AS DOUBLE) AS value FROM r_overview
UNION ALL
SELECT 'overview' AS section, CAST(NULL AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'types' AS metric, CAST(types AS DOUBLE) AS value FROM r_overview
UNION ALL
SELECT 'overview' AS section, CAST(NULL AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'locations' AS metric, CAST(locations AS DOUBLE) AS value FROM r_overview
UNION ALL
SELECT 'overview' AS section, CAST(NULL AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'first_time' AS metric, CAST(first_time AS DOUBLE) AS value FROM r_overview
UNION ALL
SELECT 'overview' AS section, CAST(NULL AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'last_time' AS metric, CAST(last_time AS DOUBLE) AS value FROM r_overview
UNION ALL
SELECT 'value_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'rows' AS metric, CAST(rows AS DOUBLE) AS value FROM r_stats
UNION ALL
SELECT 'value_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'mean' AS metric, CAST(mean AS DOUBLE) AS value FROM r_stats
UNION ALL
SELECT 'value_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'std' AS metric, CAST(std AS DOUBLE) AS value FROM r_stats
UNION ALL
SELECT 'value_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'min' AS metric, CAST(min AS DOUBLE) AS value FROM r_stats
UNION ALL
SELECT 'value_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'max' AS metric, CAST(max AS DOUBLE) AS value FROM r_stats
UNION ALL
SELECT 'value_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'q1' AS metric, CAST(q1 AS DOUBLE) AS value FROM r_stats
UNION ALL
SELECT 'value_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'median' AS metric, CAST(median AS DOUBLE) AS value FROM r_stats
UNION ALL
SELECT 'value_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'q3' AS metric, CAST(q3 AS DOUBLE) AS value FROM r_stats
UNION ALL
SELECT 'anomaly_rate' AS section, CAST(NULL AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'anomalies' AS metric, CAST(anomalies AS DOUBLE) AS value FROM r_rate
UNION ALL
SELECT 'anomaly_rate' AS section, CAST(NULL AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'rate_pct' AS metric, CAST(rate_pct AS DOUBLE) AS value FROM r_rate
UNION ALL
SELECT 'anomalies_by_type' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'anomalies' AS metric, CAST(anomalies AS DOUBLE) AS value FROM r_shares
UNION ALL
SELECT 'anomalies_by_type' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(NULL AS INT) AS hour, 'share_pct' AS metric, CAST(share_pct AS DOUBLE) AS value FROM r_shares
UNION ALL
SELECT 'hourly_averages' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(hour AS INT) AS hour, 'mean' AS metric, CAST(mean AS DOUBLE) AS value FROM r_hourly WHERE count > 0
UNION ALL
SELECT 'hourly_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(hour AS INT) AS hour, 'mean' AS metric, CAST(mean AS DOUBLE) AS value FROM r_hourly
UNION ALL
SELECT 'hourly_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(hour AS INT) AS hour, 'max' AS metric, CAST(max AS DOUBLE) AS value FROM r_hourly
UNION ALL
SELECT 'hourly_stats' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(hour AS INT) AS hour, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM r_hourly
UNION ALL
SELECT 'peak_hour' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(peak_hour AS INT) AS hour, 'mean' AS metric, CAST(mean AS DOUBLE) AS value FROM r_peak
UNION ALL
SELECT 'busiest_hour' AS section, CAST(sensor_type AS VARCHAR) AS sensor_type, CAST(busiest_hour AS INT) AS hour, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM r_busiest
