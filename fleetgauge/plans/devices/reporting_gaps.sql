SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (
    SELECT device_id, event_time AS gap_start,
           lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_end
    FROM ${dated_readings}
)
WHERE gap_seconds > 600
