-- Accepted events with a time, their minute, and the delivery of a staged replay that brings them.
SELECT *, date_trunc('minute', event_time) AS start_time, start_time + INTERVAL 1 MINUTE AS end_time,
       strftime(start_time, '%Y-%m-%d %H_%M') AS window_start,
       CASE WHEN broker_time < TIMESTAMP '2026-03-16 06:00:30' THEN 1
            WHEN broker_time < TIMESTAMP '2026-03-16 14:00:30' THEN 2
            ELSE 3 END AS delivery
FROM ${accepted_messages}
WHERE event_time IS NOT NULL
