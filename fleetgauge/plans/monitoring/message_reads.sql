-- One row per log row and message that it covers.
SELECT batch.*, message.msg_offset
FROM ${batch_log} AS batch
JOIN device_messages AS message
  ON message.partition_id = batch.partition_id AND msg_offset >= from_offset AND msg_offset < until_offset
