WITH kept AS ${trimmed_readings}
SELECT reported.device_id, reported.date, count(DISTINCT kept.date)::INTEGER AS num_days, count(*) AS num_kept,
       list_sort(list(event_duration))[(95 * count(*) + 99) // 100] AS event_duration_p95
FROM (SELECT DISTINCT device_id, date FROM kept) AS reported
JOIN kept ON kept.device_id = reported.device_id AND kept.date BETWEEN reported.date - 6 AND reported.date
GROUP BY reported.device_id, reported.date
