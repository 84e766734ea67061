SELECT device_id, broker_time::DATE AS date, count(*) AS num_messages,
       count(*) FILTER (failed_filter = 'no_temperature') AS no_temperature,
       count(*) FILTER (failed_filter = 'no_duration') AS no_duration,
       count(*) FILTER (failed_filter = 'no_status') AS no_status,
       count(*) FILTER (failed_filter = 'error_status') AS error_status,
       count(*) FILTER (failed_filter IS NULL) AS num_accepted,
       count(*) FILTER (failed_filter IS NULL AND event_time IS NULL) AS accepted_untimed,
       count(failed_filter) / count(*) AS loss_share
FROM ${decoded_messages}
GROUP BY ALL
