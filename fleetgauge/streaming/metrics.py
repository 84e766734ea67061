"""Streaming query metrics for the dashboard: input rate, latency, processing rate and dropped late events."""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.sources.partitioned_table import PartitionedTable

_METRICS_SCHEMA = (
    "job_name string, run_id string, batch_id bigint, started_at timestamp, input_rows bigint, input_rate double, "
    "latency_ms bigint, processing_rate double, watermark timestamp, state_rows bigint, late_drops bigint, "
    "missed_batches bigint"
)

# Counts the late events dropped by a batch, given its source entry in the progress report and the watermark.
LateCounter = Callable[[Mapping, datetime], int]


def metrics_table(path: str) -> PartitionedTable:
    """Return the metrics table, with one row per query and micro-batch.

    ``input_rate`` is rows per second since the job's previous batch, even across restarts, and ``late_drops`` counts
    events. Spark retains only a query's last 100 progress reports; ``missed_batches`` counts those lost before
    this one. Metrics that depend on a missed or nonexistent previous batch are null.
    """
    return PartitionedTable.by_date(path, _METRICS_SCHEMA, "started_at")


class MetricsRecorder:
    """Appends one row to a ``metrics_table`` for each completed micro-batch of the given queries.

    Spark counts late rows only after aggregating by window, so when it reports any, ``count_late`` counts the events.
    """

    def __init__(
        self,
        spark: SparkSession,
        queries: Sequence[StreamingQuery],
        path: str,
        count_late: LateCounter,
    ):
        self._spark = spark
        self._queries = queries
        self._table = metrics_table(path)
        self._count_late = count_late
        self._recorded_until = {query.runId: -1 for query in queries}
        self._latest = None

    def record(self) -> None:
        """Append metrics for the batches completed since the last call."""
        if self._latest is None:
            latest_batch = F.max(F.struct("batch_id", "started_at", "watermark"))
            latest_by_job = (
                self._table.read(self._spark)
                .groupBy("job_name")
                .agg(latest_batch)
                .toArrow()
            )
            self._latest = dict(zip(*latest_by_job.to_pydict().values()))
        rows = []
        for report in (
            json.loads(progress.json)
            for query in self._queries
            for progress in query.recentProgress
        ):
            if (
                "addBatch" in report["durationMs"]
                and report["batchId"] > self._recorded_until[report["runId"]]
            ):
                rows.append(
                    self._as_row(
                        report, self._latest.get(report["name"], {"batch_id": -1})
                    )
                )
                self._latest[report["name"]], self._recorded_until[report["runId"]] = (
                    rows[-1],
                    report["batchId"],
                )
        if rows:
            self._table.append(
                self._spark.createDataFrame(pa.Table.from_pylist(rows), _METRICS_SCHEMA)
            )

    def _as_row(self, report: Mapping, previous: Mapping) -> dict:
        started_at = datetime.fromisoformat(report["timestamp"])
        watermark = report.get("eventTime", {}).get("watermark")
        missed_batches = report["batchId"] - previous["batch_id"] - 1
        is_consecutive = report["batchId"] > 0 and not missed_batches
        elapsed_seconds = (
            (started_at - previous["started_at"]).total_seconds()
            if is_consecutive
            else 0
        )
        late_drops = 0
        if any(
            operator["numRowsDroppedByWatermark"]
            for operator in report["stateOperators"]
        ):
            # Spark closes windows using the current batch's watermark, but drops late rows using the previous batch's.
            late_drops = (
                self._count_late(report["sources"][0], previous["watermark"])
                if is_consecutive
                else None
            )
        return {
            "job_name": report["name"],
            "run_id": report["runId"],
            "batch_id": report["batchId"],
            "started_at": started_at,
            "input_rows": report["numInputRows"],
            "input_rate": (
                report["numInputRows"] / elapsed_seconds
                if elapsed_seconds > 0
                else None
            ),
            "latency_ms": report["durationMs"]["triggerExecution"],
            "processing_rate": report.get("processedRowsPerSecond"),
            "watermark": watermark and datetime.fromisoformat(watermark),
            "state_rows": sum(
                operator["numRowsTotal"] for operator in report["stateOperators"]
            ),
            "late_drops": late_drops,
            "missed_batches": max(missed_batches, 0),
        }
