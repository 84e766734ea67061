SELECT device_id, date, list_sort(list(event_duration))[(95 * count(*) + 99) // 100] AS event_duration_p95
FROM ${trimmed_readings}
GROUP BY device_id, date
