-- The topic with keys as text and times as UTC wall-clock values.
SELECT partition_id, msg_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, msg_key, msg_value,
       nullif(decode(msg_key, 'replace'), '') AS device_id
FROM device_messages
