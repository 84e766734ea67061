WITH placed AS (
    SELECT * EXCLUDE (start_time, end_time), start_time - to_minutes(unnest([0, 1, 2, 3, 4])) AS start_time
    FROM ${watermarked_events}
)
SELECT device_id, start_time, start_time + INTERVAL 5 MINUTE AS end_time, avg(temperature) AS avg_temperature,
       avg(event_duration) AS avg_event_duration, count(*) AS num_events,
       count(*) FILTER (status = 'warning') AS num_warnings
FROM placed
WHERE start_time + INTERVAL 5 MINUTE <= final_watermark
GROUP BY ALL
