SELECT device_id, event_time, event_duration, temperature, status, count(*) OVER device AS num_events,
       count(*) FILTER (status = 'error') OVER device AS num_errors
FROM ${status_reports}
WINDOW device AS (PARTITION BY device_id)
QUALIFY place = num_events
