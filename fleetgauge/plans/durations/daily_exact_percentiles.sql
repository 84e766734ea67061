WITH measures AS (
    SELECT device_id, date, unnest(['event_duration', 'temperature']) AS measure,
           unnest([event_duration, temperature]) AS reading
    FROM ${dated_readings}
), days AS (
    SELECT device_id, date, measure, count(*) AS n, list_sort(list(reading)) AS ranked
    FROM measures
    WHERE isfinite(reading)
    GROUP BY device_id, date, measure
)
SELECT device_id, date, measure, n AS num_values, ranked[1] AS min_value,
       ranked[(50 * n + 99) // 100] AS p50, ranked[(90 * n + 99) // 100] AS p90,
       ranked[(95 * n + 99) // 100] AS p95, ranked[(99 * n + 99) // 100] AS p99, ranked[n] AS max_value
FROM days
