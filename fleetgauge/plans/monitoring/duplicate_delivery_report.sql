WITH bodies AS (
    SELECT device_id, count(*) AS copies, (epoch_us(max(broker_time)) - epoch_us(min(broker_time))) / 1e6 AS spread
    FROM ${topic_messages}
    WHERE octet_length(msg_value) > 0
    GROUP BY device_id, msg_value
)
SELECT device_id, sum(copies)::BIGINT AS num_messages, count(*) AS num_distinct,
       sum(copies - 1)::BIGINT AS extra_copies, max(copies) AS max_copies, max(spread) AS max_spread_seconds
FROM bodies
GROUP BY ALL
