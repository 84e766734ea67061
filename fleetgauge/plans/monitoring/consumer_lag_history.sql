SELECT job_name, batch_id, partition_id, committed_at,
       greatest(max(msg_offset + 1 - from_offset) FILTER (broker_time <= started_at), 0) AS lag_before,
       greatest(max(msg_offset + 1 - until_offset) FILTER (broker_time <= committed_at), 0) AS lag_after
FROM ${batch_log} LEFT JOIN ${topic_messages} USING (partition_id)
WHERE committed_at IS NOT NULL
GROUP BY job_name, batch_id, partition_id, committed_at
