SELECT device_id, event_time, event_duration, temperature, status, date,
       CASE WHEN isnan(stddev_event_duration) THEN 'non_finite_day'
            WHEN stddev_event_duration = 0 THEN 'constant_day'
            WHEN event_duration < avg_event_duration THEN 'low'
            ELSE 'high' END AS reason
FROM ${qualifying_readings}
WHERE NOT kept
