SELECT column_name,
       column_name IN ('avg_temperature', 'avg_event_duration', 'num_events', 'device_id', 'window_start')
           AS required,
       replace(lower(regexp_extract(column_type, '^\w+')), 'varchar', 'string') AS data_type
FROM (DESCRIBE stored_windows)
