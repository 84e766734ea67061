WITH errors AS (
    SELECT *,
           count(*) FILTER (previous_status IS DISTINCT FROM 'error') OVER (PARTITION BY device_id ORDER BY place)
               AS episode_no
    FROM ${status_reports}
    WHERE status = 'error'
)
SELECT device_id, episode_no, min(event_time) AS started_at, max(event_time) AS last_error_at,
       count(*) AS num_errors, max(next_time) FILTER (next_status <> 'error') AS recovered_at,
       date_diff('second', started_at, recovered_at) AS recovery_seconds
FROM errors
GROUP BY device_id, episode_no
