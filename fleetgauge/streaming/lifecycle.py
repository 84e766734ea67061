"""Helpers for starting streaming queries with exactly-once output and awaiting their termination."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.sources import storage

# The default interval between micro-batches.
TRIGGER = "60 seconds"

# Trigger that processes all available data and then stops.
AVAILABLE_NOW = "available-now"

_POLL_SECONDS = 5


def append_to_folder(
    rows: DataFrame,
    query_name: str,
    output: str,
    checkpoint: str,
    trigger: str,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet directory. The file sink's commit log hides uncommitted files from readers.

    Fails if the directory contains other data, which a new commit log would hide, or was written from a different
    checkpoint, in which case the new query would skip its first batches as already committed.
    """
    spark = rows.sparkSession
    if not storage.is_streaming_output(spark, output):
        storage.require_empty(spark, output)
    has_started = bool(
        storage.list_visible_names(spark, storage.join_path(checkpoint, "offsets"))
    )
    if not has_started and storage.list_visible_names(
        spark, storage.join_path(output, storage.COMMIT_LOG)
    ):
        raise FileExistsError(
            f"{output} was written from another checkpoint than {checkpoint}"
        )
    writer = _build_writer(rows, query_name, checkpoint, trigger).format("parquet")
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(output)


def for_each_batch(
    rows: DataFrame,
    query_name: str,
    checkpoint: str,
    trigger: str,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call ``process_batch`` on every micro-batch. The last batch may be replayed after a failure."""
    return (
        _build_writer(rows, query_name, checkpoint, trigger)
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is preserved, so lost blocks can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def start_together(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start multiple queries. If one fails to start, stop those already running."""
    queries = []
    try:
        for start_fn in start_fns:
            queries.append(start_fn())
    except BaseException:
        _stop_streams(queries)
        raise
    return queries


def await_streams(
    queries: Sequence[StreamingQuery], on_poll: Callable[[], None] = lambda: None
) -> None:
    """Block until all queries terminate, calling ``on_poll`` every few seconds and once at the end.

    Stopping one query leaves the others running. If a query fails, the rest are stopped and its error is raised.
    """
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            on_poll()
    finally:
        _stop_streams(queries)


def read_committed_watermark(spark: SparkSession, checkpoint: str) -> datetime:
    """Return the watermark saved by the checkpoint's last committed batch, or the Unix epoch if there is none."""
    commits_path = storage.join_path(checkpoint, "commits")
    watermark_ms = 0
    if batch_ids := [
        name
        for name in storage.list_visible_names(spark, commits_path)
        if name.isdigit()
    ]:
        # A commit file contains a format version line followed by a line of JSON.
        commit_text = storage.read_text(
            spark, storage.join_path(commits_path, max(batch_ids, key=int))
        )
        watermark_ms = json.loads(commit_text.splitlines()[1])["nextBatchWatermarkMs"]
    return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=watermark_ms)


def _stop_streams(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def _build_writer(
    rows: DataFrame, query_name: str, checkpoint: str, trigger: str
) -> DataStreamWriter:
    writer = (
        rows.writeStream.queryName(query_name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(availableNow=True)
        if trigger == AVAILABLE_NOW
        else writer.trigger(processingTime=trigger)
    )
