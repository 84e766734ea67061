WITH days AS (
    SELECT device_id, date, count(*) AS num_kept,
           list_sort(list(event_duration))[(95 * count(*) + 99) // 100] AS event_duration_p95
    FROM ${trimmed_readings}
    GROUP BY device_id, date
)
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY event_duration_p95 DESC, device_id))::INTEGER AS place,
       device_id, event_duration_p95, num_kept
FROM days
QUALIFY place <= 10
