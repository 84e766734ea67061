SELECT device_id, date_trunc('hour', event_time) AS hour_start, count(*) AS num_events,
       count(*) FILTER (status = 'ok') AS num_ok,
       count(*) FILTER (status = 'warning') AS num_warning,
       count(*) FILTER (status = 'error') AS num_error,
       num_events - num_ok - num_warning - num_error AS num_other,
       num_error / num_events AS error_share,
       count(*) FILTER (status <> 'error' AND lower(trim(status, ' ')) = 'error') AS disguised_errors
FROM ${decoded_messages}
WHERE event_time IS NOT NULL
GROUP BY device_id, hour_start
