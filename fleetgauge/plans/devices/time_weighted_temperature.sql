WITH spans AS (
    SELECT *, date_trunc('hour', event_time) AS own_hour,
           least(lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time), event_time + INTERVAL 60 SECOND)
               AS held_until
    FROM ${temperature_moments}
), pieces AS (
    SELECT *,
           epoch_us(least(held_until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(event_time, hour_start))
               AS micros
    FROM (SELECT *, unnest([own_hour, own_hour + INTERVAL 1 HOUR]) AS hour_start FROM spans)
)
SELECT device_id, hour_start, sum(micros) / 1e6 AS covered_seconds,
       sum(level * micros) / sum(micros) AS avg_temperature
FROM pieces
WHERE micros > 0
GROUP BY ALL
