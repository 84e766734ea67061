WITH settings AS (
    SELECT threshold, unnest([2, 3, 4]) AS sigmas FROM (SELECT unnest([100, 200, 400]) AS threshold)
), judged AS (
    SELECT *,
           isfinite(stddev_event_duration)
               AND event_duration > avg_event_duration - sigmas * stddev_event_duration
               AND event_duration < avg_event_duration + sigmas * stddev_event_duration AS kept
    FROM ${dated_readings}
    JOIN ${daily_duration_stats} USING (device_id, date)
    JOIN settings ON num_events > threshold
), days AS (
    SELECT threshold, sigmas, count(*) FILTER (kept) AS num_kept, count(*) FILTER (NOT kept) AS num_trimmed,
           list_sort(list(event_duration) FILTER (kept))[(95 * num_kept + 99) // 100] AS p95
    FROM judged
    GROUP BY threshold, sigmas, device_id, date
)
SELECT threshold, sigmas, count(num_kept) AS qualifying_days, count(p95) AS reported_days,
       coalesce(sum(num_kept), 0)::BIGINT AS num_kept, coalesce(sum(num_trimmed), 0)::BIGINT AS num_trimmed,
       avg(p95) AS avg_p95
FROM settings LEFT JOIN days USING (threshold, sigmas)
GROUP BY threshold, sigmas
