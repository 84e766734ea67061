WITH steps AS (
    SELECT partition_id, msg_offset,
           msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS step
    FROM device_messages
), partitions AS (
    SELECT partition_id, count(*) AS num_messages, count(*) / sum(count(*)) OVER () AS message_share,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets, count(*) FILTER (step > 1) AS num_holes
    FROM steps
    GROUP BY partition_id
), busiest AS (
    SELECT partition_id, device_id, count(*) AS sent
    FROM ${topic_messages}
    WHERE device_id IS NOT NULL
    GROUP BY partition_id, device_id
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY sent DESC, device_id) = 1
)
SELECT partitions.*, device_id AS top_device, coalesce(sent, 0) AS top_device_messages
FROM partitions LEFT JOIN busiest USING (partition_id)
