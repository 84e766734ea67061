SELECT device_id, event_time, event_duration, temperature, status, date FROM ${qualifying_readings} WHERE kept
