WITH marked AS (
    SELECT *, steady = lag(steady) OVER (PARTITION BY device_id ORDER BY event_time) AS continues
    FROM (SELECT *, CASE WHEN lowest = highest THEN highest END AS steady FROM ${temperature_moments})
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY device_id ORDER BY event_time) AS run
    FROM marked
)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS num_moments,
       max(steady) AS temperature
FROM numbered
GROUP BY device_id, run
HAVING count(*) >= 20
