SELECT partition_id, msg_offset, device_id,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty_body'
            WHEN body IS NULL THEN 'malformed'
            ELSE failed_filter END AS reason,
       coalesce(octet_length(msg_value), 0) AS body_bytes
FROM ${decoded_messages}
LEFT JOIN (SELECT partition_id, msg_offset, body FROM ${message_objects}) USING (partition_id, msg_offset)
WHERE failed_filter IS NOT NULL
