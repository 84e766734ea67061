-- Events with device, time and status, each beside its neighbours on the device's timeline.
SELECT *, row_number() OVER timeline AS place, lag(status) OVER timeline AS previous_status,
       lead(status) OVER timeline AS next_status, lead(event_time) OVER timeline AS next_time
FROM ${decoded_messages}
WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND status IS NOT NULL
WINDOW timeline AS (PARTITION BY device_id ORDER BY event_time, partition_id, msg_offset)
