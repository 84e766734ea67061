WITH landed AS (
    SELECT *, event_time::DATE AS date FROM ${raw_event_landing}
), days AS (
    SELECT device_id, date, avg(event_duration) AS mean,
           stddev_samp(event_duration) FILTER (isfinite(event_duration)) AS deviation
    FROM landed
    GROUP BY device_id, date
    HAVING count(DISTINCT (event_time, event_duration, temperature, status)) > 200
       AND bool_and(isfinite(event_duration)) AND min(event_duration) < max(event_duration)
)
SELECT device_id, date, list_sort(list(event_duration))[(95 * count(*) + 99) // 100] AS event_duration_p95
FROM landed JOIN days USING (device_id, date)
WHERE event_duration > mean - 3 * deviation AND event_duration < mean + 3 * deviation
GROUP BY device_id, date
