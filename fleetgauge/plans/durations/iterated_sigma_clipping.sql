WITH RECURSIVE passes AS (
    SELECT device_id, date, 0 AS rounds, len(durations) AS num_finite, durations FROM ${sorted_day_durations}
    UNION ALL
    SELECT device_id, date, rounds + 1, num_finite,
           [d FOR d IN durations IF d > mean - 3 * deviation AND d < mean + 3 * deviation] AS remaining
    FROM (SELECT *, list_avg(durations) AS mean, list_stddev_samp(durations) AS deviation FROM passes)
    WHERE rounds < 10 AND durations[1] < durations[-1] AND len(remaining) < len(durations)
)
SELECT device_id, date, rounds, num_finite - len(durations) AS num_removed, len(durations) AS num_kept,
       list_avg(durations) AS avg_event_duration,
       durations[(95 * len(durations) + 99) // 100] AS event_duration_p95
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY device_id, date)
