WITH profiled AS (
    SELECT *, event_time::DATE AS date, unnest([
               {profile: 'default', width: 60, lateness: 60, threshold: 200, sigmas: 3, level: 95},
               {profile: 'tuned', width: 300, lateness: 600, threshold: 100, sigmas: 2, level: 90}
           ], recursive := true)
    FROM ${raw_event_landing}
), events AS (
    SELECT *, floor(epoch(event_time) / width) AS window_no,
           window_no >= 0 AND (window_no + 1) * width <= max(epoch(event_time)) OVER () - lateness AS closed
    FROM profiled
), days AS (
    SELECT profile, device_id, date, count(*) AS landed_events,
           count(DISTINCT window_no) FILTER (closed) AS num_windows, count(*) FILTER (closed) AS aggregated_events,
           avg(event_duration) AS mean, stddev_samp(event_duration) FILTER (isfinite(event_duration)) AS deviation,
           count(DISTINCT (event_time, event_duration, temperature, status)) > max(threshold)
               AND bool_and(isfinite(event_duration)) AND min(event_duration) < max(event_duration) AS reported
    FROM events
    GROUP BY profile, device_id, date
), report AS (
    SELECT profile, device_id, date,
           list_sort(list(event_duration))[(max(level) * count(*) + 99) // 100] AS duration_percentile
    FROM events JOIN days USING (profile, device_id, date)
    WHERE reported AND event_duration > mean - sigmas * deviation AND event_duration < mean + sigmas * deviation
    GROUP BY profile, device_id, date
)
SELECT profile, device_id, date, landed_events, num_windows, aggregated_events, duration_percentile
FROM days LEFT JOIN report USING (profile, device_id, date)
