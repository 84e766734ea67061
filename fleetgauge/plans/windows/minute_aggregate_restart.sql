WITH events AS (
    SELECT *,
           CASE WHEN end_time <= max(event_time) FILTER (delivery <= 1) OVER () - INTERVAL 1 MINUTE THEN 1
                WHEN end_time <= max(event_time) FILTER (delivery <= 2) OVER () - INTERVAL 1 MINUTE THEN 2
                WHEN end_time <= final_watermark THEN 3 END AS run_no
    FROM ${watermarked_events}
)
SELECT device_id, start_time, end_time, window_start, avg(temperature) AS avg_temperature,
       avg(event_duration) AS avg_event_duration, count(*) AS num_events, run_no
FROM events
WHERE delivery <= run_no
GROUP BY ALL
