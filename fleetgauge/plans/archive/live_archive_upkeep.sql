WITH readings AS (
    SELECT device_id, event_time, event_duration, temperature, true AS before_last_upkeep FROM ${archived_readings}
    UNION ALL
    SELECT device_id, event_time, event_duration, temperature, broker_time < TIMESTAMP '2026-03-16 14:00:30'
    FROM ${accepted_messages}
)
SELECT if(before_last_upkeep AND event_time < TIMESTAMP '2026-03-16', 'summary', 'raw') AS tier,
       device_id, date_trunc('hour', event_time) AS hour_start, count(*) AS num_events,
       avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
       min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
       avg(event_duration) FILTER (isfinite(event_duration)) AS avg_event_duration,
       max(event_duration) FILTER (isfinite(event_duration)) AS max_event_duration
FROM readings
GROUP BY ALL
