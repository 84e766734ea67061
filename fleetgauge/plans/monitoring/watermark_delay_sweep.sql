WITH delays AS (
    SELECT unnest([0, 60, 120, 300, 600, 3600, 86400]) AS delay_seconds
), windows AS (
    SELECT delay_seconds, count(*) AS size,
           count(*) FILTER (end_time <= newest_before - to_seconds(delay_seconds)) AS lost
    FROM (SELECT *, unnest((SELECT list(delay_seconds) FROM delays)) AS delay_seconds FROM ${batched_events})
    GROUP BY delay_seconds, device_id, start_time
)
SELECT delay_seconds, coalesce(sum(size), 0)::BIGINT AS num_events, coalesce(sum(lost), 0)::BIGINT AS num_dropped,
       sum(lost) / sum(size) AS dropped_share, count(*) FILTER (lost > 0) AS windows_affected,
       count(*) FILTER (lost = size) AS windows_lost
FROM delays LEFT JOIN windows USING (delay_seconds)
GROUP BY delay_seconds
