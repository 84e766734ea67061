WITH commits AS (
    SELECT partition_id, msg_offset, min(committed_at) AS committed_at
    FROM ${message_reads}
    WHERE job_name = 'raw_writer'
    GROUP BY ALL
), hours AS (
    SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS num_messages, count(committed_at) AS n,
           list_sort(list((epoch_us(committed_at) - epoch_us(broker_time)) / 1e6), 'ASC', 'NULLS LAST') AS waits
    FROM ${topic_messages} LEFT JOIN commits USING (partition_id, msg_offset)
    GROUP BY hour_start
)
SELECT hour_start, num_messages, num_messages - n AS num_uncommitted, waits[(n + 1) // 2] AS p50_seconds,
       waits[(95 * n + 99) // 100] AS p95_seconds, waits[n] AS max_seconds
FROM hours
