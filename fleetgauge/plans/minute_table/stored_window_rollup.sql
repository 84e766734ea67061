WITH scoped AS (
    SELECT *, unnest(['device', 'fleet']) AS scope FROM ${usable_windows}
), placed AS (
    SELECT * REPLACE (CASE WHEN scope = 'device' THEN device_id END AS device_id), unnest(['hour', 'day']) AS grain
    FROM scoped
)
SELECT scope, grain, device_id, date_trunc(grain, start_time)::TIMESTAMP AS period_start,
       sum(num_events)::BIGINT AS num_events, count(DISTINCT start_time) AS active_minutes,
       sum(avg_temperature * num_events) FILTER (isfinite(avg_temperature))
           / sum(num_events) FILTER (isfinite(avg_temperature)) AS avg_temperature,
       sum(avg_event_duration * num_events) FILTER (isfinite(avg_event_duration))
           / sum(num_events) FILTER (isfinite(avg_event_duration)) AS avg_event_duration
FROM placed
GROUP BY ALL
