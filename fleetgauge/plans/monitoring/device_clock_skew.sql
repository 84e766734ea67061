WITH devices AS (
    SELECT device_id, count(*) AS n, list_sort(list((epoch_us(broker_time) - epoch_us(event_time)) / 1e6)) AS lags
    FROM ${decoded_messages}
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY device_id
)
SELECT device_id, n AS num_events, lags[1] AS min_lag, lags[(n + 1) // 2] AS median_lag,
       lags[(95 * n + 99) // 100] AS p95_lag, lags[n] AS max_lag,
       len([x FOR x IN lags IF x < -60]) AS num_ahead, len([x FOR x IN lags IF x > 60]) AS num_late,
       CASE WHEN median_lag < -60 THEN 'ahead' WHEN median_lag > 60 THEN 'behind' ELSE 'ok' END AS clock_state
FROM devices
