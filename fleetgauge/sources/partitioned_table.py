"""A plain Parquet table with partition-level updates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE, floor_time, minute_label, utc_date
from fleetgauge.sources import storage
from fleetgauge.workspace import materialize


@dataclass(frozen=True)
class PartitionedTable:
    """A table with ``schema``, stored under ``path`` in directories named ``<partition_name>=<partition_of()>``.

    The partition value is a short label, such as a date, derived from the row's key. Any Parquet
    reader can read the table; an update lists, reads and rewrites only the affected partitions.
    """

    path: str
    schema: str
    partition_name: str
    partition_of: Callable[[], Column]

    @classmethod
    def by_date(cls, path: str, schema: str, time_column: str) -> "PartitionedTable":
        """Return a table partitioned by the UTC date of ``time_column``."""
        return cls(path, schema, "date", lambda: utc_date(time_column))

    @classmethod
    def by_day(cls, path: str, schema: str) -> "PartitionedTable":
        """Return a table partitioned by the value of its existing ``date`` column."""
        return cls(path, schema, "day", lambda: F.col("date"))

    @classmethod
    def by_period(
        cls, path: str, schema: str, time_column: str, minutes: int
    ) -> "PartitionedTable":
        """Return a table partitioned by ``time_column`` in intervals of ``minutes``."""
        return cls(
            path,
            schema,
            "period",
            lambda: minute_label(floor_time(time_column, minutes * MINUTE)),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        return self._read_folders(
            spark, [self.path] if storage.exists(spark, self.path) else []
        )

    def read_touched(self, changes_df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions affected by ``changes_df``.

        The table directory is listed once, and only names from that listing are collected to the driver.
        """
        spark = changes_df.sparkSession
        if not (partition_dirs := storage.list_visible_names(spark, self.path)):
            return self._read_folders(spark, [])
        partition_value = F.coalesce(
            self.partition_of().cast("string"), F.lit(storage.NULL_PARTITION)
        )
        target_dirs_df = changes_df.select(
            F.concat(F.lit(f"{self.partition_name}="), partition_value).alias("name")
        ).distinct()
        matched_dirs_df = target_dirs_df.join(
            F.broadcast(spark.createDataFrame(pa.table({"name": partition_dirs}))),
            "name",
            "left_semi",
        )
        return self._read_folders(
            spark,
            [
                storage.join_path(self.path, row.name)
                for row in matched_dirs_df.collect()
            ],
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(df, "append")

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, writing to batch-specific subdirectories that a retry overwrites."""
        self._write(df.withColumn("batch", F.lit(batch_id)), "overwrite", "batch")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self._write(df, "overwrite")

    def rewrite_once(
        self,
        spark: SparkSession,
        staging_path: str,
        batch_id: int,
        build_replacement: Callable[[], DataFrame],
    ) -> None:
        """Idempotently overwrite partitions with data derived from their current contents.

        The data is first written to ``staging_path``, along with a batch ID marker. A batch retried after a
        failure only republishes the staged data, so it neither double-counts nor depends on a partially
        rewritten table.
        """
        storage.run_once(
            spark,
            _batch_marker_path(staging_path, batch_id),
            lambda: build_replacement().write.parquet(staging_path, "overwrite"),
        )
        self.republish(spark, staging_path, batch_id)

    def republish(self, spark: SparkSession, staging_path: str, batch_id: int) -> bool:
        """Publish any data that ``rewrite_once`` staged for this batch, and return whether the batch was staged."""
        if is_staged := storage.exists(
            spark, _batch_marker_path(staging_path, batch_id)
        ):
            self.replace_partitions(
                spark.read.schema(self.schema).parquet(staging_path)
            )
        return is_staged

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys."""
        storage.require_not_streaming_output(df.sparkSession, self.path)
        if storage.exists(df.sparkSession, self.path):
            updates_df = materialize(df).alias("fresh")
            join_conditions = [
                F.col(f"stored.{key}").eqNullSafe(F.col(f"fresh.{key}")) for key in keys
            ]
            unchanged_df = (
                self.read_touched(updates_df)
                .alias("stored")
                .join(updates_df, join_conditions, "left_anti")
            )
            df = materialize(unchanged_df.unionByName(updates_df))
        self.replace_partitions(df)

    def _read_folders(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def _write(self, df: DataFrame, mode: str, *subpartition_columns: str) -> None:
        storage.require_not_streaming_output(df.sparkSession, self.path)
        partitioned_df = df.withColumn(self.partition_name, self.partition_of()).hint(
            "rebalance", self.partition_name
        )
        writer = partitioned_df.write.option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(self.partition_name, *subpartition_columns)
        writer.mode(mode).parquet(self.path)


def _batch_marker_path(staging_path: str, batch_id: int) -> str:
    return storage.join_path(staging_path, f"_batch_{batch_id}")
