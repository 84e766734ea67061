WITH events AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS start_time, start_time + INTERVAL 5 MINUTE AS end_time,
           max(event_time) OVER () - INTERVAL 1 MINUTE AS watermark
    FROM ${status_reports}
    WHERE event_time >= TIMESTAMP '1970-01-01'
)
SELECT device_id, start_time, end_time, count(*) AS num_events, count(*) FILTER (status = 'error') AS num_errors,
       num_errors / num_events AS error_share
FROM events
WHERE end_time <= watermark
GROUP BY device_id, start_time, end_time
HAVING num_events >= 10 AND 2 * num_errors >= num_events
