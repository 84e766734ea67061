WITH marked AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) + INTERVAL 300 SECOND
               AS starts
    FROM ${watermarked_events}
    WHERE device_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY event_time) AS session_no FROM marked
)
SELECT device_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS num_events,
       avg(temperature) AS avg_temperature, avg(event_duration) AS avg_event_duration
FROM numbered
GROUP BY device_id, session_no
HAVING last_time + INTERVAL 300 SECOND <= max(final_watermark)
