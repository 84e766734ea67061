-- The readings that belong to a device-day.
SELECT * FROM ${archived_readings} WHERE device_id IS NOT NULL AND event_time IS NOT NULL
