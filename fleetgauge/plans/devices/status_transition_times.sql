WITH steps AS (
    SELECT device_id, if(status IN ('ok', 'warning', 'error'), status, 'other') AS from_status,
           if(next_status IN ('ok', 'warning', 'error'), next_status, 'other') AS to_status,
           date_diff('second', event_time, next_time) AS gap
    FROM ${status_reports}
)
SELECT device_id, from_status, to_status, count(*) AS num_transitions, sum(gap)::BIGINT AS total_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY device_id, from_status) AS probability
FROM steps
WHERE gap <= 300
GROUP BY device_id, from_status, to_status
