"""DataFrame helpers shared by the operators. None of them collects an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.operators.joins import MIN_ROWS_PER_SLICE, join_summaries
from fleetgauge.workspace import stage

DOCUMENT_KEY_SCHEMA = "doc struct<doc_id: bigint, text_hash: bigint>"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a size is already configured.

    Spark's default suits narrow rows. A batch of documents is held in memory several times, all outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def text_bytes() -> Column:
    """Cast the text to binary so it reaches Python unchanged even if it is not valid UTF-8."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> Column:
    """Build a composite key from the id and a text hash, which distinguishes rows with duplicate or null ids."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``document_key`` and ``text_bytes``, and limit the Arrow batch size for processing them in Python."""
    limit_batch_bytes(docs.sparkSession)
    return docs.select(document_key(), text_bytes())


def earliest(*position_cols: str) -> Column:
    """Aggregate to the smallest ``doc`` key and its smallest ``position_cols`` values. Null ids sort last."""
    return F.min(
        F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc", *position_cols)
    ).dropFields("unnamed")


def select_one_row_per_key(docs: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc`` key in ``included_keys``, preserving all columns."""
    key_col = _make_temp_column_name(docs)
    deduplicated = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return deduplicated.join(
        included_keys.select("doc").toDF(key_col), key_col, "left_semi"
    ).drop(key_col)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc`` key is not in ``excluded_keys``, preserving all columns."""
    key_col = _make_temp_column_name(docs)
    return (
        docs.withColumn(key_col, document_key())
        .join(excluded_keys.select("doc").toDF(key_col), key_col, "left_anti")
        .drop(key_col)
    )


def with_group_aggregates(
    df: DataFrame, group_col: str, salt_col: str, *aggregates: Column
) -> DataFrame:
    """Add each group's ``num_rows`` and ``aggregates`` to its rows, salting by ``salt_col``. Reads ``df`` twice."""
    summaries = stage(
        df.groupBy(group_col).agg(F.count("*").alias("num_rows"), *aggregates)
    )
    return join_summaries(df, summaries, [group_col], identity=[salt_col])


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_col: str,
    how: str = "inner",
    min_rows_per_slice: int = MIN_ROWS_PER_SLICE,
) -> DataFrame:
    """Inner or left join ``df`` to the few rows of ``lookup`` that match on ``join_key``. Reads ``df`` twice.

    Join keys must be non-null. They are counted first, so only the matching part of ``lookup`` is sized for a
    broadcast. If it is too large, frequent keys are salted by ``salt_col``.
    """
    key_counts = df.groupBy(join_key).agg(F.count("*").alias("num_rows"))
    filtered_lookup = stage(key_counts.join(lookup.hint("merge"), join_key, how))
    return join_summaries(
        df, filtered_lookup, [join_key], "num_rows", min_rows_per_slice, [salt_col]
    ).drop("num_rows")


def group_by_partition_id(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by a column of ids below ``num_groups``, assigned to tasks round-robin because hashing would be uneven."""
    num_tasks = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        df.withColumn(id_col, F.col(id_col).cast("int"))
        .repartitionById(num_tasks, id_col)
        .groupBy(id_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    block_col: str,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows per ``group_col``, ordered by ``block_col`` and then ``order_by``.

    Rows are sorted within each block, and only the block totals are combined in a single task. Reads ``df`` twice.
    The group and block columns must be non-null.
    """

    def exclusive_sum(amount: Column, window) -> Column:
        return (
            F.sum(amount).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - amount
        )

    block_totals = df.groupBy(group_col, block_col).agg(F.sum(value).alias(output_col))
    block_offsets = block_totals.withColumn(
        output_col,
        exclusive_sum(
            F.col(output_col), Window.partitionBy(group_col).orderBy(block_col)
        ),
    )
    sum_within_block = exclusive_sum(
        value, Window.partitionBy(group_col, block_col).orderBy(*order_by)
    )
    return df.join(block_offsets, [group_col, block_col]).withColumn(
        output_col, F.col(output_col) + sum_within_block
    )


def _make_temp_column_name(df: DataFrame) -> str:
    return "key".rjust(max(map(len, df.columns)) + 1, "_")
