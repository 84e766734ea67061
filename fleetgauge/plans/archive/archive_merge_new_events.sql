WITH stored AS (
    SELECT device_id, event_time, event_duration, temperature, status FROM ${archived_readings}
)
SELECT *, 'archive' AS origin FROM stored
UNION ALL
SELECT *, 'topic' FROM (SELECT * FROM ${raw_event_landing} EXCEPT SELECT * FROM stored)
