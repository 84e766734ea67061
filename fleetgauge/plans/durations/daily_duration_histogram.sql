WITH buckets AS (
    SELECT date, floor(least(greatest(event_duration, -1), 60))::INTEGER AS bucket, count(*) AS num_events,
           count(*) FILTER (status = 'warning') AS num_warnings
    FROM ${archived_readings}
    WHERE event_time IS NOT NULL AND isfinite(event_duration)
    GROUP BY ALL
)
SELECT *,
       sum(num_events) OVER (PARTITION BY date ORDER BY bucket) / sum(num_events) OVER (PARTITION BY date)
           AS cumulative_share
FROM buckets
