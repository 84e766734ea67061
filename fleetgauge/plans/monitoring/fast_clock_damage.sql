WITH events AS (
    SELECT *, date_trunc('minute', broker_time) AS batch,
           max({'time': event_time, 'device': coalesce(device_id, '')}) OVER (
               ORDER BY date_trunc('minute', broker_time)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
           ) AS newest
    FROM ${watermarked_events}
)
SELECT nullif(newest.device, '') AS device_id, count(*) AS num_dropped,
       count(DISTINCT events.device_id) AS devices_affected, min(batch) AS first_batch, max(batch) AS last_batch
FROM events
WHERE end_time <= newest.time - INTERVAL 1 MINUTE AND end_time > batch - INTERVAL 1 MINUTE
GROUP BY newest.device
