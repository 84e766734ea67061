WITH samples AS (
    SELECT device_id, event_duration, unnest([date, date + 1]) AS date, unnest([true, false]) AS own
    FROM ${dated_readings}
    WHERE isfinite(event_duration)
), shares AS (
    SELECT device_id, date,
           count(*) FILTER (own) OVER whole AS num_values, count(*) FILTER (NOT own) OVER whole AS num_previous,
           count(*) FILTER (own) OVER up_to AS own_rank, count(*) FILTER (NOT own) OVER up_to AS previous_rank
    FROM samples
    WINDOW whole AS (PARTITION BY device_id, date), up_to AS (PARTITION BY device_id, date ORDER BY event_duration)
)
SELECT device_id, date, num_values, num_previous,
       max(abs(own_rank / num_values - previous_rank / num_previous)) AS distance
FROM shares
WHERE num_values > 200 AND num_previous > 200
GROUP BY ALL
