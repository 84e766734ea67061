SELECT device_id, date, count(*) AS num_rows,
       count(DISTINCT (event_time, event_duration, temperature, status))
           FILTER (device_id IS NOT NULL AND date IS NOT NULL) AS num_events,
       avg(event_duration) AS avg_event_duration,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN NOT bool_and(isfinite(event_duration)) THEN 'NaN'::DOUBLE
            WHEN min(event_duration) = max(event_duration) THEN 0
            ELSE stddev_samp(event_duration) FILTER (isfinite(event_duration)) END AS stddev_event_duration,
       num_events > 200 AS qualifies
FROM ${archived_readings}
GROUP BY device_id, date
