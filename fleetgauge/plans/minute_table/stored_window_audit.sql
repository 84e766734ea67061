WITH found AS (
    SELECT device_id, start_time,
           unnest([
               CASE WHEN device_id IS NULL THEN 'null_device' END,
               CASE WHEN NOT whole_minute THEN 'bad_bounds' END,
               CASE WHEN window_start <> strftime(start_time, '%Y-%m-%d %H_%M') THEN 'bad_label' END,
               CASE WHEN (isfinite(avg_temperature) AND isfinite(avg_event_duration)) IS NOT TRUE THEN 'bad_mean' END,
               CASE WHEN num_events < 1 THEN 'bad_count' END,
               CASE WHEN num_alike > 1 THEN 'repeated' END
           ]) AS problem
    FROM (SELECT *, count(*) OVER (PARTITION BY device_id, start_time) AS num_alike FROM ${flat_windows})
)
SELECT device_id, start_time, problem, count(*) AS num_rows FROM found WHERE problem IS NOT NULL GROUP BY ALL
