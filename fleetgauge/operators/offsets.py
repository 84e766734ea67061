"""Match messages to offset ranges without a range join.

Joining on the partition alone would compare every message with every range, in one task per partition. Instead,
offsets are packed into 64-bit bitmap words. Messages and ranges are equi-joined on (partition, word), a key shared by
at most 64 messages. Only indexed words are processed, regardless of how wide a range or an offset gap is.

A range is a row with ``partition_id``, ``from_offset`` (inclusive) and ``until_offset`` (exclusive).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.bits import bit_mask, mask_below, mask_from, word_index
from fleetgauge.operators.sequences import Ordering, with_running_sums
from fleetgauge.workspace import materialize

_CHUNK_BITS = 16
_WORD_KEY = ["partition_id", "word"]


def count_offset_runs(messages: DataFrame) -> DataFrame:
    """Count the maximal runs of consecutive offsets in each partition as ``num_runs``.

    Each message flags its own offset as present and the previous offset as having a successor. A run ends at a
    present offset with no successor.
    """
    flagged = messages.withColumn("back", F.explode(F.lit([0, 1]))).withColumn(
        "at", F.col("msg_offset") - F.col("back")
    )
    present_bits, successor_bits = [
        F.bit_or(F.when(F.col("back") == lag, bit_mask("at")).otherwise(0))
        for lag in (0, 1)
    ]
    run_ends = F.bit_count(present_bits.bitwiseAND(F.bitwise_not(successor_bits)))
    words = flagged.groupBy("partition_id", word_index("at")).agg(
        run_ends.alias("run_ends")
    )
    return words.groupBy("partition_id").agg(F.sum("run_ends").alias("num_runs"))


def with_message_count(
    ranges: DataFrame, messages: DataFrame, output_col: str
) -> DataFrame:
    """Add the number of messages in each range, computed as the difference between its endpoint ranks."""

    def rank_at(endpoint: str) -> Column:
        rank_in_word = F.bit_count(
            F.col(f"{endpoint}.bits").bitwiseAND(mask_below(f"{endpoint}_offset"))
        )
        return F.col(f"{endpoint}.messages_before") + rank_in_word

    indexed_ranges = _join_word_index(ranges, _build_word_index(messages, ranges))
    return indexed_ranges.select(
        *ranges.columns,
        F.greatest(rank_at("until") - rank_at("from"), F.lit(0)).alias(output_col),
    )


def with_covering_range_stats(
    df: DataFrame,
    messages: DataFrame,
    ranges: DataFrame,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over the ranges that cover each row of ``df``, which must be derived from ``messages``.

    Ranges that cover the same part of a word are pre-aggregated before the join. Every name in
    ``aggregates`` becomes an array of these partial results, empty or null for an uncovered row.
    """
    index = _build_word_index(messages, ranges)
    first_pos = F.col("from.words_before")
    last_pos = F.col("until.words_before")
    word_pos = F.col("words_before")
    stride = 1 << _CHUNK_BITS
    # Split long ranges into strides and repartition before exploding into words, to spread the work across the cluster.
    range_words = (
        _join_word_index(
            ranges.filter(F.col("from_offset") < F.col("until_offset")), index
        )
        .withColumn("stride", F.explode(F.sequence(first_pos, last_pos, F.lit(stride))))
        .repartition("partition_id", "stride")
        .withColumn(
            "words_before",
            F.explode(
                F.sequence("stride", F.least(F.col("stride") + stride - 1, last_pos))
            ),
        )
    )
    start_mask = F.when(word_pos == first_pos, mask_from("from_offset")).otherwise(-1)
    end_mask = F.when(word_pos == last_pos, mask_below("until_offset")).otherwise(-1)
    word_stats = (
        range_words.groupBy(
            "partition_id",
            "words_before",
            start_mask.bitwiseAND(end_mask).alias("mask"),
        )
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .groupBy("partition_id", "words_before")
        .agg(F.collect_list(F.struct("mask", *aggregates)).alias("parts"))
        .join(index, ["partition_id", "words_before"])
        .select(*_WORD_KEY, "parts")
    )
    joined = df.withColumn("word", word_index("msg_offset")).join(
        word_stats, _WORD_KEY, "left"
    )
    covering_parts = F.filter(
        "parts", lambda part: part["mask"].bitwiseAND(bit_mask("msg_offset")) != 0
    )
    enriched = joined.withColumn("parts", covering_parts)
    return enriched.select(
        *df.columns, *[F.col("parts")[name].alias(name) for name in aggregates]
    )


def _build_word_index(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Index each word that contains a message or range endpoint, with counts of the preceding words and messages."""
    endpoint_words = F.explode(
        F.array(word_index("from_offset"), word_index("until_offset"))
    )
    endpoints = ranges.select(
        "partition_id", endpoint_words.alias("word"), F.lit(0).alias("bits")
    )
    message_bits = messages.select(
        "partition_id",
        word_index("msg_offset").alias("word"),
        bit_mask("msg_offset").alias("bits"),
    )
    words = (
        message_bits.unionByName(endpoints)
        .groupBy(*_WORD_KEY)
        .agg(F.bit_or("bits").alias("bits"))
    )
    counts = words.withColumns({"messages": F.bit_count("bits"), "words": F.lit(1)})
    word_ordering = Ordering(
        ["partition_id"], ["word"], [F.shiftright("word", _CHUNK_BITS)]
    )
    index = with_running_sums(counts, word_ordering, "messages", "words")
    return materialize(
        index.select(*_WORD_KEY, "bits", "messages_before", "words_before")
    )


def _join_word_index(ranges: DataFrame, index: DataFrame) -> DataFrame:
    """Add the index entries for both endpoints of each range, as the structs ``from`` and ``until``."""
    for endpoint in ("from", "until"):
        entries = index.select(
            *_WORD_KEY,
            F.struct("bits", "messages_before", "words_before").alias(endpoint),
        )
        ranges = (
            ranges.withColumn("word", word_index(f"{endpoint}_offset"))
            .join(entries, _WORD_KEY)
            .drop("word")
        )
    return ranges
