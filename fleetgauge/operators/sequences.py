"""Skew-resistant window operations that avoid processing all of a key's rows in one task.

A window partitioned by device sorts the busiest device's entire history in a single task. This module splits each
key's rows into ordered chunks instead. Each chunk is processed independently, and only its boundary rows or its total
are passed to the next coarser level, where the chunks are merged. The results are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import or_zero
from fleetgauge.functions.times import HOUR, floor_time
from fleetgauge.workspace import materialize

PreviousColumnGetter = Callable[[str], Column]


@dataclass(frozen=True)
class Ordering:
    """Partition keys, sort order and chunk expressions for a chunked window operation.

    ``chunks`` are listed from finest to coarsest. Each must be non-null and non-decreasing along ``order``, and each
    finer chunk must lie entirely within one coarser chunk.
    """

    keys: Sequence[str]
    order: Sequence[str | Column]
    chunks: Sequence[Column]

    def coarser(self) -> "Ordering":
        """Return this ordering without its finest chunk level."""
        return replace(self, chunks=self.chunks[1:])


def device_time_ordering(time_col: str, chunk_seconds: int = HOUR) -> Ordering:
    """Order each device's rows by ``time_col``, which must be unique within a device."""
    return Ordering(["device_id"], [time_col], [floor_time(time_col, chunk_seconds)])


def with_next_value(
    df: DataFrame, ordering: Ordering, value_col: str, output_col: str
) -> DataFrame:
    """Add the next row's ``value_col`` as ``output_col``, or null for the last row of each key."""
    window = Window.partitionBy(*ordering.chunks[:1], *ordering.keys).orderBy(
        *ordering.order
    )
    if not ordering.chunks:
        return df.withColumn(output_col, F.lead(value_col).over(window))

    first_flag = f"_first{len(ordering.chunks)}"
    last_flag = f"_last{len(ordering.chunks)}"
    with_next = df.withColumns(
        {
            output_col: F.lead(value_col).over(window),
            first_flag: _is_first(window),
            last_flag: _is_last(window),
        }
    )
    boundary_rows = with_next_value(
        with_next.filter(F.col(first_flag) | F.col(last_flag)),
        ordering.coarser(),
        value_col,
        output_col,
    )
    return (
        with_next.filter(~F.col(last_flag))
        .unionByName(boundary_rows.filter(F.col(last_flag)))
        .drop(first_flag, last_flag)
    )


def merge_runs(
    spans: DataFrame,
    ordering: Ordering,
    continues_run: Callable[[PreviousColumnGetter], Column],
    aggregates: Mapping[str, Callable[[str], Column]],
    where: Column | None = None,
) -> DataFrame:
    """Merge each maximal run of consecutive spans into one span, and keep the runs that satisfy ``where``.

    ``continues_run`` receives a getter for the previous span's columns and returns whether the current span extends
    that span's run. ``aggregates`` maps every non-key column to an aggregate function. These must be associative,
    like min and sum, because partial runs are merged again across chunk boundaries.
    """
    run_filter = F.lit(True) if where is None else where

    def merge_level(partial_runs: DataFrame, level: Ordering) -> DataFrame:
        chunked = (
            partial_runs.withColumn("_chunk", level.chunks[0])
            if level.chunks
            else partial_runs
        )
        partition_cols = ["_chunk", *level.keys] if level.chunks else level.keys
        window = Window.partitionBy(*partition_cols).orderBy(*level.order)
        extends_previous = (
            F.col("_open")
            & ~_is_first(window)
            & continues_run(lambda name: F.lag(name).over(window))
        )
        flagged = chunked.withColumns(
            {
                "_starts": F.when(extends_previous, 0).otherwise(1),
                "_last": _is_last(window),
            }
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        runs = (
            flagged.withColumn("_run", F.sum("_starts").over(running_window))
            .groupBy(*partition_cols, "_run")
            .agg(
                *[
                    aggregate(name).alias(name)
                    for name, aggregate in {**aggregates, "_last": F.max}.items()
                ]
            )
            .select(*spans.columns, (F.col("_run") == 1).alias("_open"), "_last")
        )
        if not level.chunks:
            return runs.filter(run_filter)
        is_boundary = F.col("_open") | F.col("_last")
        runs = materialize(runs.filter(is_boundary | run_filter))
        return runs.filter(~is_boundary).unionByName(
            merge_level(runs.filter(is_boundary), level.coarser())
        )

    # Only the first span of a chunk, flagged as ``_open``, can extend the previous span at the next level.
    return merge_level(spans.withColumn("_open", F.lit(True)), ordering).select(
        *spans.columns
    )


def with_running_sums(
    df: DataFrame, ordering: Ordering, *col_names: str, where: Column | None = None
) -> DataFrame:
    """Add ``<name>_before`` (the sum over preceding rows) and ``<name>_total`` per key. Null keys are dropped.

    ``where`` filters on these columns. It is first applied to each chunk, aggregated to a single row, and must be
    true for the chunk if it is true for any of its rows. Chunks that fail are pruned before sorting.
    """
    return _with_running_aggregate(
        df,
        ordering,
        col_names,
        F.sum,
        lambda local, prefix: or_zero(local) + or_zero(prefix),
        where,
    )


def with_running_max(
    df: DataFrame, ordering: Ordering, *col_names: str, where: Column | None = None
) -> DataFrame:
    """Like ``with_running_sums``, but for the maximum. ``<name>_before`` is null in each key's first row."""
    return _with_running_aggregate(df, ordering, col_names, F.max, F.greatest, where)


def _with_running_aggregate(
    df: DataFrame,
    ordering: Ordering,
    col_names: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    where: Column | None,
) -> DataFrame:
    # Without a hint, Spark may broadcast the input rows. The few chunks that pass ``where`` fit in a hash table.
    join_strategy = "merge" if where is None else "shuffle_hash"

    def prefix_scan(
        level_df: DataFrame, chunk_cols: list[str], order: Sequence[str | Column]
    ) -> DataFrame:
        partition_cols = [*chunk_cols, *ordering.keys]
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        if chunk_cols:
            chunk_totals = level_df.groupBy(*partition_cols).agg(
                *[aggregate(name).alias(name) for name in col_names]
            )
            scanned_chunks = prefix_scan(
                chunk_totals, chunk_cols[1:], chunk_cols[:1]
            ).drop(*col_names)
            level_df = level_df.join(scanned_chunks.hint(join_strategy), partition_cols)
            prefixes = {name: F.col(f"{name}_before") for name in col_names}
        else:
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            level_df = level_df.withColumns(
                {
                    f"{name}_total": aggregate(name).over(full_window)
                    for name in col_names
                }
            )
            prefixes = dict.fromkeys(col_names, F.lit(None))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        running_cols = {
            f"{name}_before": combine(
                aggregate(name).over(preceding_window), prefixes[name]
            )
            for name in col_names
        }
        return (
            level_df.withColumns(running_cols)
            if where is None
            else level_df.withColumns(running_cols).filter(where)
        )

    chunks = {f"_chunk{depth}": chunk for depth, chunk in enumerate(ordering.chunks)}
    # The joins imply these not-null filters. Applying them up front gives every level an identical input plan, so
    # Spark computes its last shuffle only once.
    chunked = df.withColumns(chunks)
    for name in (*ordering.keys, *chunks):
        chunked = chunked.filter(F.col(name).isNotNull())
    return prefix_scan(chunked, list(chunks), ordering.order).drop(*chunks)


def _is_first(window: WindowSpec) -> Column:
    return F.lag(F.lit(False), 1, True).over(window)


def _is_last(window: WindowSpec) -> Column:
    return F.lead(F.lit(False), 1, True).over(window)
