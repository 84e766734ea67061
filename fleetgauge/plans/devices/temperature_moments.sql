-- One row per device and distinct time with a finite temperature.
SELECT device_id, event_time, min(temperature) AS lowest, max(temperature) AS highest,
       avg(DISTINCT temperature) AS level
FROM ${dated_readings}
WHERE isfinite(temperature)
GROUP BY ALL
