WITH lines AS (
    SELECT device_id, num_readings, CASE WHEN x_varies THEN if(y_varies, cov / var_x, 0) END AS slope,
           mean_y - slope * mean_x AS intercept,
           CASE WHEN x_varies AND y_varies THEN cov / sqrt(var_x * var_y) END AS correlation
    FROM ${device_profiles}
)
SELECT device_id, num_readings, slope, intercept,
       sqrt(avg((event_duration - intercept - slope * temperature) ^ 2)) AS rmse, correlation
FROM lines JOIN device_readings USING (device_id)
WHERE isfinite(temperature) AND isfinite(event_duration)
GROUP BY ALL
