-- The events that a streamed window can take, with the watermark after the last of them.
SELECT *, max(event_time) OVER () - INTERVAL 1 MINUTE AS final_watermark
FROM ${delivered_events}
WHERE event_time >= TIMESTAMP '1970-01-01'
