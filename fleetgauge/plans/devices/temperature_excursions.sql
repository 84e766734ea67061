WITH marked AS (
    SELECT *,
           lag(highest) OVER timeline > 30 AND event_time <= lag(event_time) OVER timeline + INTERVAL 300 SECOND
               AS continues
    FROM ${temperature_moments}
    WINDOW timeline AS (PARTITION BY device_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY event_time) AS spell
    FROM marked
    WHERE highest > 30
)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS num_moments,
       max(highest) AS peak_temperature, first(event_time ORDER BY highest DESC, event_time) AS peak_at
FROM numbered
GROUP BY device_id, spell
