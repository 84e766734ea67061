WITH seconds AS (
    SELECT date_trunc('second', broker_time) AS second_start, count(*) AS messages,
           sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0)) AS bytes
    FROM ${topic_messages}
    GROUP BY ALL
)
SELECT date_trunc('minute', second_start) AS minute_start, sum(messages)::BIGINT AS num_messages,
       sum(messages) / 60 AS rows_per_second, sum(bytes)::BIGINT AS num_bytes,
       max(messages) AS peak_second_messages
FROM seconds
GROUP BY ALL
