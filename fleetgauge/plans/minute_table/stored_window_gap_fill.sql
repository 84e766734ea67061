WITH linked AS (
    SELECT *, date_diff('minute', start_time, lead(start_time) OVER timeline) AS minutes_to_next,
           lead(avg_temperature) OVER timeline - avg_temperature AS rise
    FROM ${temperature_series}
    WINDOW timeline AS (PARTITION BY device_id ORDER BY start_time)
)
SELECT device_id, start_time, avg_temperature, false AS interpolated FROM linked
UNION ALL
SELECT device_id, start_time + to_minutes(step), avg_temperature + rise * step / minutes_to_next, true
FROM (SELECT *, unnest(range(1, minutes_to_next)) AS step FROM linked WHERE minutes_to_next <= 6)
