WITH streamed AS (
    SELECT * EXCLUDE (run_no) FROM ${minute_aggregate_restart}
), landed AS (
    SELECT * FROM ${watermarked_events} WHERE delivery <= 2
), rebuilt AS (
    SELECT device_id, start_time, end_time, window_start, avg(temperature) AS avg_temperature,
           avg(event_duration) AS avg_event_duration, count(*) AS num_events
    FROM landed
    WHERE end_time <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM landed)
    GROUP BY ALL
)
SELECT rebuilt.*, 'rebuilt' AS origin, coalesce(streamed.num_events, 0) AS streamed_events
FROM rebuilt
LEFT JOIN streamed
  ON streamed.device_id IS NOT DISTINCT FROM rebuilt.device_id AND streamed.start_time = rebuilt.start_time
UNION ALL
SELECT *, 'streamed', num_events
FROM streamed
ANTI JOIN rebuilt
  ON streamed.device_id IS NOT DISTINCT FROM rebuilt.device_id AND streamed.start_time = rebuilt.start_time
