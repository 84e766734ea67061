SELECT device_id, start_time, end_time, strftime(start_time, '%Y-%m-%d %H_%M') AS window_start,
       sum(avg_temperature * num_events) FILTER (isfinite(avg_temperature))
           / sum(num_events) FILTER (isfinite(avg_temperature)) AS avg_temperature,
       sum(avg_event_duration * num_events) FILTER (isfinite(avg_event_duration))
           / sum(num_events) FILTER (isfinite(avg_event_duration)) AS avg_event_duration,
       sum(num_events)::BIGINT AS num_events
FROM ${usable_windows}
GROUP BY device_id, start_time, end_time
