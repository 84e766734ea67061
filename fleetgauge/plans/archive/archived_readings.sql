-- The raw archive with times as UTC wall-clock values, and their date.
SELECT *, event_time::DATE AS date
FROM (SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM device_readings)
