WITH backlog AS (
    SELECT partition_id, max(msg_offset) AS last_skipped
    FROM ${topic_messages}
    WHERE broker_time < TIMESTAMP '2026-03-16 06:00:30'
    GROUP BY ALL
)
SELECT device_id, event_time, event_duration, temperature, status
FROM ${accepted_messages} LEFT JOIN backlog USING (partition_id)
WHERE last_skipped IS NULL OR msg_offset > last_skipped
