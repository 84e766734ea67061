SELECT device_id, start_time, end_time, window_start, avg(temperature) AS avg_temperature,
       avg(event_duration) AS avg_event_duration, count(*) AS num_events
FROM ${watermarked_events}
WHERE end_time <= final_watermark
GROUP BY ALL
