WITH centred AS (
    SELECT *, temperature - mean_x AS x, event_duration - mean_y AS y
    FROM ${archived_readings} JOIN ${device_profiles} USING (device_id)
    WHERE isfinite(temperature) AND isfinite(event_duration)
      AND x_varies AND y_varies AND cov * cov < 0.999 * var_x * var_y
)
SELECT device_id, event_time, event_duration, temperature, status,
       (x * x * var_y - 2 * x * y * cov + y * y * var_x) / (var_x * var_y - cov * cov) AS score
FROM centred
WHERE score > 13.82
