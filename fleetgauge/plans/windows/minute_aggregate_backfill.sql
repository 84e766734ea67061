SELECT device_id, start_time, start_time + INTERVAL 1 MINUTE AS end_time,
       strftime(start_time, '%Y-%m-%d %H_%M') AS window_start, avg(temperature) AS avg_temperature,
       avg(event_duration) AS avg_event_duration, count(*) AS num_events
FROM (SELECT *, date_trunc('minute', event_time) AS start_time FROM ${archived_readings})
WHERE event_time IS NOT NULL
GROUP BY ALL
