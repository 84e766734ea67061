WITH events AS (
    SELECT * FROM ${decoded_messages} WHERE event_time >= TIMESTAMP '1970-01-01'
)
SELECT warned.partition_id, warned.msg_offset, warned.device_id, warned.event_time AS warning_time,
       min(failed.event_time) AS error_time,
       min(date_diff('second', warned.event_time, failed.event_time)) AS seconds_to_error
FROM events AS warned JOIN events AS failed USING (device_id)
WHERE warned.status = 'warning' AND failed.status = 'error'
  AND failed.event_time > warned.event_time AND failed.event_time <= warned.event_time + INTERVAL 120 SECOND
GROUP BY ALL
