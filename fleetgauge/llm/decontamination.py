"""Detect benchmark passages in training text using spaced seeds, allowing for word substitutions.

A seed is a hash of the words at a mask's 1 bits, so words at its 0 bits may differ. Documents and benchmark items are
joined on their seeds. Each hit aligns an item with a position in a document, and the alignment is then verified word
by word.

A common phrase shared by many items would align all of them with every document that contains it. Around these hot
seeds, full windows are hashed instead, using masks that skip only the allowed number of substitutions, so only true
overlaps match.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import bloom
from fleetgauge.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    slice_batches,
)
from fleetgauge.llm.frames import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    select_keyed_texts,
    skew_aware_join,
    text_bytes,
    exclude_documents,
)
from fleetgauge.llm.words import Words
from fleetgauge.workspace import stage

_EXCERPT_COLUMNS = "start bigint, words array<bigint>, seeds array<struct<seed: bigint, place: bigint>>"
_HIT_COLUMNS = ("excerpt", "place", "item", "item_length", "item_place")


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words that match with at most ``substitutions`` mismatches.

    An item shorter than the window must match exactly and in full. An item shorter than every mask is too short to
    indicate contamination and never matches. The masks must be lossless: for any substitution positions in a window,
    some mask placement must skip all of them. This guarantees that seeding has no false negatives.

    A seed is hot if it occurs more than ``seed_capacity`` times in the benchmark. This threshold bounds the number of
    false-positive alignments checked per document position and never changes the result.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111101", "11110111", "11001001111")
    seed_capacity: int = 16

    def __post_init__(self):
        placements = [
            {shift + position for position, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"These masks would miss a window with substitutions at {substituted}"
                )

    @property
    def min_words(self) -> int:
        """The length of the shortest item that can match."""
        return min(map(len, self.masks))

    def window_masks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return bit masks and their span lengths, one per combination of substitutions and per short item length."""
        positions = np.arange(self.window)
        short_spans = range(self.min_words, self.window)
        full_masks = [
            ~np.isin(positions, substituted)
            for substituted in combinations(positions, self.substitutions)
        ]
        bits = np.array(
            [*full_masks, *[positions < span for span in short_spans]], np.int64
        )
        return bits, np.array([*[self.window] * len(full_masks), *short_spans])


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each merged span of matching windows: doc_id, item_id, zero-based start_word, num_words, substitutions.

    ``benchmark`` must have item_id and text columns. Case, punctuation and whitespace are ignored, and texts are never
    truncated. Null and empty texts on either side never match, and duplicate rows count once. Null ids are reported
    as null. Returns no rows if either input is empty.
    """
    return _compute_overlaps(docs, benchmark, rule).select(
        "doc.doc_id", "item_id", "start_word", "num_words", "substitutions"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Summarize ``find_overlaps`` per input row: doc_id, contaminated, sorted item_ids and longest_overlap in words."""
    overlap_summary = (
        _compute_overlaps(docs, benchmark, rule)
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("num_words").alias("longest"),
        )
    )
    return (
        docs.select(document_key())
        .join(overlap_summary, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("longest").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("longest", F.lit(0)).alias("longest_overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows in which ``find_overlaps`` finds an overlap, preserving all columns."""
    return exclude_documents(docs, _compute_overlaps(docs, benchmark, rule))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), text_bytes()
    ).distinct()
    items = items.mapInArrow(
        partial(_extract_excerpts, rule=rule, wanted=None),
        f"item_id bigint, {_EXCERPT_COLUMNS}",
    )
    items = stage(items.withColumn("item", F.monotonically_increasing_id()))

    # Apply a Bloom filter during the scan to emit only possible benchmark seeds and their surrounding words.
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        bloom.build_bloom_filter(items.select(F.explode("seeds.seed")))
    )
    excerpts = select_keyed_texts(docs).mapInArrow(
        partial(_extract_excerpts, rule=rule, wanted=seed_filter),
        f"{DOCUMENT_KEY_SCHEMA}, {_EXCERPT_COLUMNS}",
    )
    excerpts = stage(excerpts.withColumn("excerpt", F.monotonically_increasing_id()))

    shift = (F.col("place") - F.col("item_place")).cast("int").alias("shift")
    alignments = (
        _find_candidate_hits(excerpts, items, rule)
        .select("excerpt", "item", "item_length", shift)
        .distinct()
    )
    excerpt_offset = F.greatest("shift", F.lit(0))
    item_offset = F.greatest(-F.col("shift"), F.lit(0))
    aligned_excerpts = alignments.join(excerpts, "excerpt").select(
        "doc",
        "item",
        "item_length",
        item_offset.alias("item_skipped"),
        (F.col("start") + excerpt_offset).alias("first_word"),
        F.slice("words", excerpt_offset + 1, F.col("item_length") - item_offset).alias(
            "found"
        ),
    )
    expected = F.slice("words", F.col("item_skipped") + 1, F.size("found")).alias(
        "expected"
    )
    candidate_pairs = skew_aware_join(
        stage(aligned_excerpts), items.select("item", "item_id", "words"), "item", "doc"
    )
    return candidate_pairs.select(
        "doc", "item_id", "item_length", "first_word", "found", expected
    ).mapInArrow(
        partial(_verify_overlaps, rule=rule),
        f"{DOCUMENT_KEY_SCHEMA}, item_id bigint, start_word bigint, num_words bigint, substitutions bigint",
    )


def _find_candidate_hits(
    excerpts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the positions where an excerpt and an item share a rare seed or a window around a hot seed."""
    item_seeds = items.select(
        "item", F.size("words").alias("item_length"), F.inline("seeds")
    )
    seed_counts = stage(item_seeds.groupBy("seed").count())
    is_hot = F.col("count") > rule.seed_capacity
    rare_seeds = seed_counts.filter(~is_hot).select("seed")
    hot_seeds = seed_counts.filter(is_hot).select("seed")
    item_seeds = skew_aware_join(
        item_seeds.withColumnRenamed("place", "item_place"), rare_seeds, "seed", "item"
    )
    hits = skew_aware_join(
        excerpts.select("excerpt", F.inline("seeds")), item_seeds, "seed", "excerpt"
    ).select(*_HIT_COLUMNS)
    return (
        hits
        if hot_seeds.isEmpty()
        else hits.union(_find_window_hits(excerpts, items, hot_seeds, rule))
    )


def _find_window_hits(
    excerpts: DataFrame, items: DataFrame, hot_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the positions of matching windows around hot seeds. Duplicate windows are hashed and matched once."""
    windows = _extract_windows(excerpts, "excerpt", hot_seeds, rule)
    item_windows = _extract_windows(items, "item", hot_seeds, rule)
    item_windows = item_windows.filter(
        F.size("words") == F.least("length", F.lit(rule.window))
    )

    def hash_windows(df: DataFrame, wanted: Broadcast | None) -> DataFrame:
        hash_batches = partial(_compute_window_seeds, rule=rule, wanted=wanted)
        return stage(
            df.select("window", "words")
            .distinct()
            .mapInArrow(hash_batches, "window bigint, seed bigint")
        )

    item_seeds = hash_windows(item_windows, None).toDF("item_window", "seed")
    seeds = hash_windows(
        windows,
        items.sparkSession.sparkContext.broadcast(
            bloom.build_bloom_filter(item_seeds.select("seed"))
        ),
    )
    window_pairs = stage(
        skew_aware_join(seeds, item_seeds, "seed", "window").drop("seed").distinct()
    )
    item_positions = item_windows.select("item", "length", "place", "window")
    item_positions = item_positions.toDF(
        "item", "item_length", "item_place", "item_window"
    )
    matches = skew_aware_join(window_pairs, item_positions, "item_window", "window")
    return skew_aware_join(windows, matches, "window", "excerpt").select(*_HIT_COLUMNS)


def _extract_windows(
    texts: DataFrame, id_col: str, seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return each window that may contain one of ``seeds``: text id and length, window position, words and hash."""
    occurrences = skew_aware_join(
        texts.select(id_col, F.inline("seeds")), seeds, "seed", id_col
    )
    starts = F.sequence(
        F.greatest(F.col("place") + rule.min_words - rule.window, F.lit(0)), "place"
    )
    texts_with_starts = (
        occurrences.select(id_col, F.explode(starts).alias("place"))
        .distinct()
        .join(texts, id_col)
    )
    words = F.slice("words", F.col("place").cast("int") + 1, rule.window)
    windows = texts_with_starts.select(
        id_col, F.size("words").alias("length"), "place", words.alias("words")
    )
    return stage(windows.withColumn("window", F.xxhash64("words")))


def _compute_window_seeds(
    batches: Batches, rule: OverlapRule, wanted: Broadcast | None
) -> Batches:
    """Compute the seeds of each window.

    Item windows (``wanted`` is None) use the masks that span their exact length. Document windows use every mask that
    fits and keep only the seeds that pass the ``wanted`` Bloom filter.
    """
    bits, spans = rule.window_masks()
    for batch in batches:
        lengths = batch["words"].value_lengths().to_numpy()
        terms = np.zeros((len(lengths), rule.window), np.int64)
        positions = concat_ranges(0, lengths)
        terms[lengths_to_parent_indices(lengths), positions] = mix64(
            batch["words"].flatten().to_numpy() + positions
        )
        row_indices, mask_indices = np.nonzero(
            spans == lengths[:, None] if wanted is None else spans <= lengths[:, None]
        )
        seeds = mix64((terms @ bits.T + spans)[row_indices, mask_indices])
        selected = (
            slice(None)
            if wanted is None
            else bloom.probe_bloom_filter(wanted.value, seeds)
        )
        yield pa.record_batch(
            {
                "window": batch["window"].take(row_indices[selected]),
                "seed": seeds[selected],
            }
        )


def _extract_excerpts(
    batches: Batches, rule: OverlapRule, wanted: Broadcast | None
) -> Batches:
    """Extract the text spans within one window of any seed that passes the optional ``wanted`` Bloom filter.

    Each excerpt includes those seeds and the first column of its input row.
    """
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"])
        hashes = words.hashes()
        seeds, positions = _compute_seeds(words, hashes, rule.masks, wanted)
        if not len(seeds):
            continue
        text_indices = words.text_numbers[positions]
        context_starts = np.maximum(positions - rule.window, words.bounds[text_indices])
        context_ends = np.minimum(
            positions + rule.window, words.bounds[text_indices + 1]
        )
        bounds = _group_overlapping_intervals(context_starts, context_ends)
        text_indices = text_indices[bounds[:-1]]
        starts = context_starts[bounds[:-1]]
        lengths = context_ends[bounds[1:] - 1] - starts
        seed_structs = pa.StructArray.from_arrays(
            [seeds, positions - np.repeat(starts, np.diff(bounds))], ["seed", "place"]
        )
        yield pa.record_batch(
            {
                batch.column_names[0]: batch[0].take(text_indices),
                "start": starts - words.bounds[text_indices],
                "words": to_list_array(
                    hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
                ),
                "seeds": to_list_array(seed_structs, bounds),
            }
        )


def _compute_seeds(
    words: Words, hashes: np.ndarray, masks: tuple[str, ...], wanted: Broadcast | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds for all masks and their start positions, sorted by position and filtered by ``wanted``."""
    all_seeds, all_positions = [], []
    for mask_index, mask in enumerate(masks):
        seeds = np.full(max(len(hashes) - len(mask) + 1, 0), mask_index)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            seeds = seeds * 0x100000001B3 + hashes[offset : offset + len(seeds)]
        seeds = mix64(seeds)
        positions = (
            np.arange(len(seeds))
            if wanted is None
            else bloom.probe_bloom_filter(wanted.value, seeds)
        )
        positions = positions[
            words.text_numbers[positions]
            == words.text_numbers[positions + len(mask) - 1]
        ]
        all_seeds.append(seeds[positions])
        all_positions.append(positions)
    seeds = np.concatenate(all_seeds)
    positions = np.concatenate(all_positions)
    order = np.argsort(positions)
    return seeds[order], positions[order]


def _verify_overlaps(batches: Batches, rule: OverlapRule) -> Batches:
    for batch in batches:
        lengths = batch["found"].value_lengths().to_numpy()
        item_lengths = batch["item_length"].to_numpy()
        cumulative_mismatches = lengths_to_offsets(
            batch["found"].flatten().to_numpy()
            != batch["expected"].flatten().to_numpy()
        )
        window_sizes = np.minimum(item_lengths, rule.window)
        num_windows = np.maximum(lengths - window_sizes + 1, 0)
        row_starts = lengths_to_offsets(lengths)[:-1]
        row_indices = lengths_to_parent_indices(num_windows)
        starts = concat_ranges(row_starts, num_windows)
        ends = starts + window_sizes[row_indices]
        is_match = (
            cumulative_mismatches[ends] - cumulative_mismatches[starts]
            <= np.where(window_sizes == rule.window, rule.substitutions, 0)[row_indices]
        )
        if not is_match.any():
            continue
        row_indices = row_indices[is_match]
        starts = starts[is_match]
        ends = ends[is_match]
        bounds = _group_overlapping_intervals(starts, ends)
        row_indices = row_indices[bounds[:-1]]
        starts = starts[bounds[:-1]]
        ends = ends[bounds[1:] - 1]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_indices),
                "item_id": batch["item_id"].take(row_indices),
                "start_word": batch["first_word"].to_numpy()[row_indices]
                + starts
                - row_starts[row_indices],
                "num_words": ends - starts,
                "substitutions": cumulative_mismatches[ends]
                - cumulative_mismatches[starts],
            }
        )


def _group_overlapping_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the boundaries of the runs of sorted intervals in which each interval overlaps the previous one."""
    return np.concatenate(
        [[0], np.flatnonzero(starts[1:] >= ends[:-1]) + 1, [len(starts)]]
    )
