"""A Parquet table that a stream updates by key, at a cost that scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.sources import storage
from fleetgauge.sources.partitioned_table import PartitionedTable

COMPACTION_INTERVAL = 32


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table with one row of ``schema`` per key, stored as a base plus deltas from recent batches.

    ``combine`` merges rows with equal ``keys`` and must be commutative and associative. It is applied on read, and
    every ``fold_every`` batches to compact the deltas into the affected base partitions, given by ``partition_of``.
    Each row records the last batch it includes, so compacted deltas are never double-counted.
    """

    path: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    partition_of: Callable[[], Column]
    fold_every: int = COMPACTION_INTERVAL

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet. Key filters are pushed down."""
        return self._merged(self._base.read(spark), self._recent(spark))

    def claim(self, spark: SparkSession, checkpoint: str, *layout_params: int) -> None:
        """Raise unless the table is new or was written from this checkpoint with the same layout parameters."""
        marker_name = "_".join(map(str, ["_layout", self.fold_every, *layout_params]))
        storage.run_once(
            spark,
            storage.join_path(checkpoint, marker_name),
            lambda: storage.require_empty(spark, self.path),
        )

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's delta and compact when due. A retry overwrites its own delta, so this is idempotent."""
        spark = changes_df.sparkSession
        slot = batch_id % self.fold_every
        delta_df = changes_df.withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        ).hint("rebalance")
        delta_df.write.mode("overwrite").parquet(
            storage.join_path(self.path, f"recent/slot={slot}")
        )
        if slot == self.fold_every - 1:
            self._base.rewrite_once(
                spark, self._staging, batch_id, lambda: self._folded(spark, batch_id)
            )

    def update(
        self,
        spark: SparkSession,
        batch_id: int,
        compute_changes: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compute changes from the table's state before this batch, then ``add`` them."""
        if not self._base.republish(spark, self._staging, batch_id):
            previous_df = self._merged(
                self._base.read(spark), self._recent(spark, batch_id % self.fold_every)
            )
            self.add(compute_changes(previous_df), batch_id)

    @property
    def _base(self) -> PartitionedTable:
        return PartitionedTable(
            storage.join_path(self.path, "base"),
            self._stored,
            "part",
            self.partition_of,
        )

    @property
    def _stored(self) -> str:
        return f"{self.schema}, batch_id bigint"

    @property
    def _staging(self) -> str:
        return storage.join_path(self.path, "folding")

    def _recent(
        self, spark: SparkSession, excluded_slot: int | None = None
    ) -> DataFrame:
        deltas_dir = storage.join_path(self.path, "recent")
        slots = set(storage.list_visible_names(spark, deltas_dir)) - {
            f"slot={excluded_slot}"
        }
        return spark.read.schema(self._stored).parquet(
            *[storage.join_path(deltas_dir, slot) for slot in slots]
        )

    def _folded(self, spark: SparkSession, batch_id: int) -> DataFrame:
        deltas_df = self._recent(spark)
        compacted_df = self._merged(self._base.read_touched(deltas_df), deltas_df)
        return compacted_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    def _merged(self, base_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        union_df = base_df.withColumn("folded", F.col("batch_id")).unionByName(
            deltas_df, allowMissingColumns=True
        )
        is_compacted_delta = F.col("folded").isNull() & (
            F.col("batch_id") <= F.max("folded").over(Window.partitionBy(*self.keys))
        )
        columns = base_df.drop("batch_id").columns
        active_df = union_df.withColumn("covered", is_compacted_delta).filter(
            ~F.col("covered").eqNullSafe(True)
        )
        return self.combine(active_df.select(*columns)).select(*columns)
