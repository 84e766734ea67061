WITH events AS (
    SELECT *,
           CASE WHEN end_time <= max(event_time) FILTER (delivery <= 1) OVER () - INTERVAL 1 MINUTE THEN 1
                WHEN end_time <= max(event_time) FILTER (delivery <= 2) OVER () - INTERVAL 1 MINUTE THEN 2
                WHEN end_time <= max(event_time) OVER () - INTERVAL 1 MINUTE THEN 3 END AS closing_delivery
    FROM ${watermarked_events}
    WHERE event_time <= broker_time + INTERVAL 60 SECOND
)
SELECT device_id, start_time, end_time, window_start, avg(temperature) AS avg_temperature,
       avg(event_duration) AS avg_event_duration, count(*) AS num_events
FROM events
WHERE delivery <= closing_delivery
GROUP BY ALL
