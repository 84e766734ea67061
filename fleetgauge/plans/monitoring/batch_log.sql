-- The distinct rows of the batch log, with times as UTC wall-clock values.
SELECT DISTINCT * REPLACE (
    make_timestamp(epoch_us(started_at)) AS started_at, make_timestamp(epoch_us(committed_at)) AS committed_at
)
FROM consumer_batches
