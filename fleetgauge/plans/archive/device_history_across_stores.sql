WITH archived AS (
    SELECT DISTINCT device_id, event_time, event_duration, temperature, status FROM ${archived_readings}
), events AS (
    SELECT *, 'archive' AS store FROM archived
    UNION ALL
    SELECT *, 'topic' FROM (SELECT * FROM ${raw_event_landing} EXCEPT SELECT * FROM archived)
), parts AS (
    SELECT device_id, event_time, store, 1 AS weight, temperature::DOUBLE AS heat, event_duration::DOUBLE AS duration
    FROM events
    WHERE event_time IS NOT NULL
    UNION ALL
    SELECT device_id, start_time, 'window', num_events, avg_temperature, avg_event_duration
    FROM ${stored_window_repair} AS stored
    ANTI JOIN events
      ON events.device_id IS NOT DISTINCT FROM stored.device_id AND date_trunc('minute', event_time) = start_time
)
SELECT device_id, date_trunc('hour', event_time) AS hour_start,
       sum(if(store = 'window', weight, 0))::BIGINT AS window_events,
       count(*) FILTER (store = 'archive') AS archive_events,
       count(*) FILTER (store = 'topic') AS topic_events,
       sum(heat * weight) FILTER (isfinite(heat)) / sum(weight) FILTER (isfinite(heat)) AS avg_temperature,
       sum(duration * weight) FILTER (isfinite(duration)) / sum(weight) FILTER (isfinite(duration))
           AS avg_event_duration
FROM parts
GROUP BY ALL
