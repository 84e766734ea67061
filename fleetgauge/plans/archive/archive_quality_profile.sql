SELECT date, count(*) AS num_rows,
       count(DISTINCT (device_id, event_time, event_duration, temperature, status)) AS num_distinct,
       count(DISTINCT device_id) AS num_devices,
       count(*) FILTER (device_id IS NULL) AS null_device,
       count(*) FILTER (NOT regexp_full_match(device_id, 'device_id_[0-9]+')) AS odd_device,
       count(*) FILTER (status NOT IN ('ok', 'warning', 'error')) AS unknown_status,
       count(*) FILTER (NOT isfinite(temperature)) AS bad_temperature,
       count(*) FILTER (NOT isfinite(event_duration)) AS bad_duration,
       min(temperature) FILTER (isfinite(temperature)) AS min_temperature,
       max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
       min(event_duration) FILTER (isfinite(event_duration)) AS min_duration,
       max(event_duration) FILTER (isfinite(event_duration)) AS max_duration
FROM ${archived_readings}
GROUP BY ALL
