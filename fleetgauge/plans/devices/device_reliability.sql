WITH episodes AS (
    SELECT *,
           date_diff('second', lag(started_at) OVER (PARTITION BY device_id ORDER BY episode_no), started_at)
               AS seconds_since_previous
    FROM ${error_episodes}
)
SELECT device_id, count(*) AS num_failures, avg(seconds_since_previous) AS mean_seconds_between,
       avg(recovery_seconds) AS mean_recovery_seconds, max(recovery_seconds) AS max_recovery_seconds,
       bool_or(recovered_at IS NULL) AS still_failing
FROM episodes
GROUP BY device_id
