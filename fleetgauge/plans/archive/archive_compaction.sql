SELECT device_id, date, count(*) AS rows_before,
       count(DISTINCT (event_time, event_duration, temperature, status)) AS rows_after,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM ${archived_readings}
GROUP BY ALL
