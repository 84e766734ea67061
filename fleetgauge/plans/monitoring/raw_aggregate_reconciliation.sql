WITH reads AS (
    SELECT partition_id, msg_offset, count(*) FILTER (job_name = 'raw_writer') AS raw_reads,
           count(*) FILTER (job_name = 'window_aggregator') AS window_reads
    FROM ${message_reads}
    WHERE committed_at IS NOT NULL
    GROUP BY ALL
)
SELECT device_id, start_time, count(*) AS topic_events, coalesce(sum(raw_reads), 0)::BIGINT AS raw_events,
       coalesce(sum(window_reads), 0)::BIGINT AS aggregated_events
FROM ${delivered_events} LEFT JOIN reads USING (partition_id, msg_offset)
GROUP BY device_id, start_time
HAVING raw_events <> aggregated_events
