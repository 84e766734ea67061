WITH baselines AS (
    SELECT device_id, avg(event_duration) AS mean, stddev_samp(event_duration) AS deviation
    FROM device_readings
    WHERE isfinite(event_duration)
    GROUP BY device_id
    HAVING count(*) > 200 AND min(event_duration) < max(event_duration)
)
SELECT partition_id, msg_offset, device_id, event_time, event_duration, (event_duration - mean) / deviation AS z_score
FROM ${accepted_messages} JOIN baselines USING (device_id)
WHERE isfinite(event_duration) AND abs(z_score) >= 3
