SELECT device_id, broker_time AS last_seen,
       lead(broker_time) OVER (PARTITION BY device_id ORDER BY broker_time) AS resumed_at
FROM ${topic_messages}
WHERE device_id IS NOT NULL
QUALIFY coalesce(resumed_at, max(broker_time) OVER ()) > last_seen + INTERVAL 600 SECOND
