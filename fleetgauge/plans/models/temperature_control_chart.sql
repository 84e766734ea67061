WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY start_time) AS place FROM ${temperature_series}
), chart AS (
    SELECT *, avg_temperature AS smoothed, 0::DOUBLE AS excess FROM points WHERE place = 1
    UNION ALL
    SELECT points.*, smoothed + 0.1 * (points.avg_temperature - smoothed),
           greatest(excess + (points.avg_temperature - smoothed) - 0.5, 0)
    FROM chart JOIN points ON points.device_id = chart.device_id AND points.place = chart.place + 1
)
SELECT device_id, start_time, avg_temperature, smoothed, excess, excess > 5 AS alarm FROM chart
