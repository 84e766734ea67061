WITH batches AS (
    SELECT job_name, batch_id, min(started_at) AS started_at,
           CASE WHEN count(committed_at) = count(*) THEN max(committed_at) END AS committed_at
    FROM ${batch_log}
    GROUP BY job_name, batch_id
), spans AS (
    SELECT job_name, batch_id, started_at, coalesce(num_read, 0) AS input_rows,
           epoch_us(committed_at) - epoch_us(started_at) AS latency,
           epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY job_name ORDER BY batch_id)) AS pause
    FROM batches
    LEFT JOIN (SELECT job_name, batch_id, count(*) AS num_read FROM ${message_reads} GROUP BY ALL)
        USING (job_name, batch_id)
)
SELECT job_name, batch_id, started_at, input_rows, latency / 1000 AS latency_ms,
       CASE WHEN latency > 0 THEN input_rows / (latency / 1e6) END AS processing_rate,
       CASE WHEN pause > 0 THEN input_rows / (pause / 1e6) END AS input_rate
FROM spans
