WITH committed AS (
    SELECT * FROM ${batch_log} WHERE committed_at IS NOT NULL AND from_offset < until_offset
), edges AS (
    SELECT DISTINCT job_name, partition_id, unnest([from_offset, until_offset]) AS edge FROM committed
), depths AS (
    SELECT job_name, partition_id, edge, count(*) FILTER (from_offset <= edge AND edge < until_offset) AS num_reads
    FROM edges JOIN committed USING (job_name, partition_id)
    GROUP BY ALL
), changes AS (
    SELECT * FROM depths
    QUALIFY num_reads IS DISTINCT FROM lag(num_reads) OVER (PARTITION BY job_name, partition_id ORDER BY edge)
), spans AS (
    SELECT job_name, partition_id, edge AS from_offset,
           lead(edge) OVER (PARTITION BY job_name, partition_id ORDER BY edge) AS until_offset, num_reads
    FROM changes
)
SELECT job_name, partition_id, from_offset, until_offset, num_reads, count(*) AS num_messages
FROM spans JOIN device_messages USING (partition_id)
WHERE num_reads <> 1 AND msg_offset >= from_offset AND msg_offset < until_offset
GROUP BY ALL
