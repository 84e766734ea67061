SELECT hour_start, device_id, count(*) AS approx_messages,
       (sum(count(*)) OVER (PARTITION BY hour_start))::BIGINT AS hour_messages
FROM (SELECT *, date_trunc('hour', broker_time) AS hour_start FROM ${topic_messages})
WHERE device_id IS NOT NULL
GROUP BY hour_start, device_id
QUALIFY approx_messages * 100 >= hour_messages * 5
