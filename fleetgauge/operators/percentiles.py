"""Exact percentiles for groups of any size.

Spark's exact percentile holds all of a group's values in one task's memory. This module first counts values in
bounded-size shards, which spreads hot keys across tasks. The counts per value band then identify the band that
contains each percentile, and only those bands are sorted, independently of each other. Groups known to be small can
instead stay within a single shard, where they are counted and ranked without another shuffle.

For a group of n values, percentile p is the value at ascending rank ceil(p * n / 100). Percentile 0 is the minimum.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import magnitude_band
from fleetgauge.operators.sequences import Ordering, with_running_sums
from fleetgauge.operators.shares import SHARD, repartition_into_shards

WEIGHT = "weight"

# A task that ranks whole groups buffers its rows in several sorts, so its shard size is reduced by this factor.
_SORTED_COPIES = 4


def value_counts(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    num_rows: int | None = None,
    whole_groups: bool = False,
) -> DataFrame:
    """Return one row per group and distinct value, with its frequency as ``weight``.

    ``num_rows`` is an estimated row count that sets the number of tasks. If omitted, the rows are counted first.
    With ``whole_groups``, each group goes to one task and keeps its ``SHARD`` column, so all groups must be small.
    Include ``SHARD`` in the keys passed to ``by_measure`` to rank them without another shuffle.
    """
    num_rows = rows.count() if num_rows is None else num_rows
    if whole_groups:
        return _count_sorted_values(
            repartition_into_shards(
                rows.select(*keys, value), keys, _SORTED_COPIES * num_rows
            ),
            keys,
            value,
        )
    sharded = repartition_into_shards(
        rows.select(*keys, value), [*keys, value], num_rows
    )
    return (
        sharded.groupBy(SHARD, *keys, value).agg(F.count("*").alias(WEIGHT)).drop(SHARD)
    )


def by_measure(keys: Sequence[str], value: str) -> Ordering:
    """Order each group's distinct finite floats ascending, chunked by band unless ``keys`` includes ``SHARD``."""
    return Ordering(keys, [value], [] if SHARD in keys else [magnitude_band(value)])


def by_micros(keys: Sequence[str], value: str) -> Ordering:
    """Order each group's distinct microsecond durations, in chunks of about one second and about twelve days."""
    return Ordering(keys, [value], [F.shiftright(value, 20), F.shiftright(value, 40)])


def rank_for_percentiles(
    counts: DataFrame,
    ordering: Ordering,
    percents: Iterable[int],
    weights: Sequence[str] = (WEIGHT,),
    summed: Sequence[str] = (),
) -> GroupedData:
    """Rank each group's value counts and keep only the candidate rows for ``percents``.

    Aggregate the result with ``percentile``, or with ``total`` for the ``weights`` and ``summed`` columns.
    Pass multiple weight columns to rank multiple samples of the same values at once.
    """
    candidate_conditions = [
        F.expr(
            f"{percent} * {weight}_total BETWEEN 100 * {weight}_before AND 100 * ({weight}_before + {weight})"
        )
        for percent in percents
        for weight in weights
    ]
    ranked = with_running_sums(
        counts, ordering, *weights, *summed, where=reduce(or_, candidate_conditions)
    )
    return ranked.groupBy(*[key for key in ordering.keys if key != SHARD])


def percentile(value: str, percent: int, weight: str = WEIGHT) -> Column:
    """Return the aggregate for a percentile passed to ``rank_for_percentiles``; null if all weights are 0."""
    reaches_rank = F.expr(
        f"{weight} > 0 AND 100 * ({weight}_before + {weight}) >= {percent} * {weight}_total"
    )
    return F.min(F.when(reaches_rank, F.col(value)))


def total(col_name: str = WEIGHT) -> Column:
    """Return the aggregate for a column's sum over the whole group, for use with ``rank_for_percentiles``."""
    return F.max(f"{col_name}_total")


def _count_sorted_values(
    sharded: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Count equal values using the sort that ranking already requires, which avoids a hash aggregation."""
    window = Window.partitionBy(*keys, SHARD).orderBy(value)
    first_pos = F.rank().over(window)
    last_pos = F.count("*").over(window)
    counts = sharded.withColumns(
        {
            WEIGHT: last_pos - first_pos + 1,
            "_is_first": F.row_number().over(window) == first_pos,
        }
    )
    return counts.filter("_is_first").drop("_is_first")
