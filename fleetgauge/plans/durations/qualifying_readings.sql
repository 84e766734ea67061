-- The readings of the qualifying device-days, with their day's statistics and the verdict of the trim.
SELECT *,
       isfinite(stddev_event_duration)
           AND event_duration > avg_event_duration - 3 * stddev_event_duration
           AND event_duration < avg_event_duration + 3 * stddev_event_duration AS kept
FROM ${dated_readings} JOIN ${daily_duration_stats} USING (device_id, date)
WHERE qualifies
