SELECT device_id, event_time, event_duration, temperature, status FROM ${accepted_messages}
