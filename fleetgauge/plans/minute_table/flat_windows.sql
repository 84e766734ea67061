-- The stored windows with their bounds as UTC wall-clock columns.
SELECT * EXCLUDE (time_window),
       make_timestamp(epoch_us(time_window.start_time)) AS start_time,
       make_timestamp(epoch_us(time_window.end_time)) AS end_time,
       (start_time = date_trunc('minute', start_time) AND end_time = start_time + INTERVAL 1 MINUTE) IS TRUE
           AS whole_minute
FROM stored_windows
