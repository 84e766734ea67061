-- The finite durations of each qualifying device-day, as one sorted list.
SELECT device_id, date, list_sort(list(event_duration)) AS durations
FROM ${qualifying_readings}
WHERE isfinite(event_duration)
GROUP BY device_id, date
