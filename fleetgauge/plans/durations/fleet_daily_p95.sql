SELECT date, count(DISTINCT device_id) AS num_devices, count(*) AS num_kept,
       list_sort(list(event_duration))[(95 * count(*) + 99) // 100] AS event_duration_p95
FROM ${trimmed_readings}
GROUP BY date
