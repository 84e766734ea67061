SELECT run_no, device_id, count(*) AS num_rows, max(event_time) AS last_event_time
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM ${accepted_messages})
WHERE run_no > 1 OR broker_time < TIMESTAMP '2026-03-16 06:00:30'
GROUP BY ALL
