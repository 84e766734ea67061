WITH strings AS (
    SELECT *,
           CASE WHEN regexp_full_match(content, '-?\d+(\.\d+)?') THEN TRY_CAST(content AS FLOAT) END AS number,
           CASE WHEN regexp_full_match(content, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN date_trunc('second', make_timestamp(epoch_us(TRY_CAST(content AS TIMESTAMPTZ))))
           END AS instant
    FROM ${message_fields}
    WHERE json_type = 'string'
), repairs AS (
    SELECT partition_id, msg_offset,
           max(instant) FILTER (field_name = 'timestamp') AS iso_time,
           max(number) FILTER (field_name = 'event_duration') AS quoted_duration,
           max(number) FILTER (field_name = 'temperature') AS quoted_temperature
    FROM strings
    GROUP BY ALL
), timed AS (
    SELECT *,
           CASE WHEN epoch > 253402300799 AND epoch <= 253402300799999
                THEN make_timestamp(floor(epoch)::BIGINT // 1000 * 1000000) ELSE iso_time END AS new_time
    FROM ${decoded_messages} LEFT JOIN repairs USING (partition_id, msg_offset)
), repaired AS (
    SELECT partition_id, msg_offset, device_id,
           coalesce(event_time, new_time) AS event_time,
           coalesce(event_duration, quoted_duration) AS event_duration,
           coalesce(temperature, quoted_temperature) AS temperature,
           status,
           new_time IS NOT NULL AS time_repaired,
           coalesce(quoted_duration, quoted_temperature) IS NOT NULL AS values_repaired
    FROM timed
)
SELECT *
FROM repaired
WHERE (time_repaired OR values_repaired) AND event_time IS NOT NULL
  AND event_duration IS NOT NULL AND temperature IS NOT NULL AND status <> 'error'
