SELECT partition_id, msg_offset, device_id, event_time, newest_before - INTERVAL 1 MINUTE AS watermark
FROM ${batched_events}
WHERE end_time <= watermark
