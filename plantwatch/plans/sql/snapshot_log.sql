WITH cycle_readings AS (
    SELECT *, dense_rank() OVER (ORDER BY epoch_us(arrival) // 60000000) AS cycle,
           CAST(round_even(epoch_us(time) / 1000000.0, 0) AS BIGINT) AS second
    FROM readings
),
ends AS (
    SELECT DISTINCT 'cycle_' || cycle AS snapshot, cycle AS last_cycle FROM cycle_readings WHERE cycle % 10 = 0
    UNION ALL
    SELECT 'final', max(cycle) FROM cycle_readings HAVING count(*) > 0
),
kept AS (
    SELECT snapshot, last_cycle, min(time) AS time, count(*) AS covered
    FROM ends JOIN cycle_readings ON cycle <= last_cycle
    GROUP BY snapshot, last_cycle, sensor_id, second
)
SELECT snapshot, last_cycle AS cycle, CAST(sum(covered) AS BIGINT) AS history, count(*) AS records,
       min(time) AS first_time, max(time) AS last_time
FROM kept GROUP BY snapshot, last_cycle
