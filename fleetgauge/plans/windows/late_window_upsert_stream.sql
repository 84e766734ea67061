SELECT device_id, start_time, end_time, window_start, avg(temperature) AS avg_temperature,
       avg(event_duration) AS avg_event_duration, count(*) AS num_events,
       min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM ${delivered_events}
GROUP BY ALL
