-- Moments of temperature and duration of each device with more than 200 finite readings.
SELECT device_id, count(*) AS num_readings, avg(temperature) AS mean_x, avg(event_duration) AS mean_y,
       var_samp(temperature) AS var_x, var_samp(event_duration) AS var_y,
       covar_samp(temperature, event_duration) AS cov,
       min(temperature) < max(temperature) AS x_varies, min(event_duration) < max(event_duration) AS y_varies
FROM device_readings
WHERE device_id IS NOT NULL AND isfinite(temperature) AND isfinite(event_duration)
GROUP BY device_id
HAVING count(*) > 200
