-- One repaired temperature per named device and minute.
SELECT device_id, start_time, avg_temperature
FROM ${stored_window_repair}
WHERE device_id IS NOT NULL AND avg_temperature IS NOT NULL
