WITH saved AS (
    SELECT partition_id, arg_max(until_offset, batch_id) AS start_offset
    FROM consumer_batches
    WHERE job_name = 'raw_writer' AND committed_at IS NOT NULL
    GROUP BY ALL
)
SELECT partition_id, msg_offset, device_id, event_time, event_duration, temperature, status
FROM ${accepted_messages} LEFT JOIN saved USING (partition_id)
WHERE start_offset IS NULL OR msg_offset >= start_offset
