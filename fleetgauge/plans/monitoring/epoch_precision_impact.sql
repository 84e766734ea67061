WITH events AS (
    SELECT device_id, event_time, make_timestamp(trunc(epoch::FLOAT::DOUBLE)::BIGINT * 1000000) AS coarse_time
    FROM ${delivered_events}
)
SELECT device_id, event_time::DATE AS date, count(*) AS num_events,
       count(*) FILTER (date_trunc('minute', event_time) <> date_trunc('minute', coarse_time)) AS moved_minute,
       count(*) FILTER (event_time::DATE <> coarse_time::DATE) AS moved_date,
       max(abs(date_diff('second', event_time, coarse_time))) AS max_shift_seconds
FROM events
GROUP BY ALL
