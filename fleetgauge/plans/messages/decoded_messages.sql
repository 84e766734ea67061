-- Every message with its event columns.
WITH fields AS (
    SELECT *,
           CASE WHEN json_type = 'number' OR content IN ('NaN', 'Infinity', '-Infinity')
                THEN coalesce(TRY_CAST(content AS FLOAT), if(content LIKE '-%', '-inf', 'inf')::FLOAT)
           END AS measure
    FROM ${message_fields}
), bodies AS (
    SELECT partition_id, msg_offset,
           max(TRY_CAST(content AS DOUBLE)) FILTER (field_name = 'timestamp' AND json_type = 'number') AS epoch,
           max(measure) FILTER (field_name = 'event_duration') AS event_duration,
           max(measure) FILTER (field_name = 'temperature') AS temperature,
           max(content) FILTER (field_name = 'status') AS status
    FROM fields
    GROUP BY ALL
)
SELECT *,
       CASE WHEN epoch BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(trunc(epoch)::BIGINT * 1000000) END AS event_time,
       CASE WHEN temperature IS NULL THEN 'no_temperature'
            WHEN event_duration IS NULL THEN 'no_duration'
            WHEN status IS NULL THEN 'no_status'
            WHEN status = 'error' THEN 'error_status' END AS failed_filter
FROM ${topic_messages} LEFT JOIN bodies USING (partition_id, msg_offset)
