WITH events AS (
    SELECT device_id, date_trunc('minute', event_time) AS start_time,
           CASE WHEN event_time >= TIMESTAMP '1970-01-01'
                THEN start_time + INTERVAL 2 MINUTE <= max(event_time) OVER () END AS closed
    FROM ${accepted_messages}
)
SELECT device_id, count(*) AS landed_events,
       count(DISTINCT start_time) FILTER (closed) AS num_windows,
       count(*) FILTER (closed) AS aggregated_events,
       count(*) FILTER (closed IS NULL) AS untimed_events,
       count(*) FILTER (NOT closed) AS open_events
FROM events
GROUP BY ALL
