-- Windowable events, each with the newest event time among those that arrived in earlier minutes.
SELECT *,
       max(event_time) OVER (
           ORDER BY date_trunc('minute', broker_time)
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
       ) AS newest_before
FROM ${watermarked_events}
