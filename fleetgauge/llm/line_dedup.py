"""Corpus-wide exact and near-duplicate line removal.

MinHash LSH assigns lines to buckets. Two lines in a bucket share an edge if their exact Jaccard similarity meets the
threshold, and one line is kept per connected component. To avoid enumerating all pairs in a bucket, each line is first
compared with one pivot per bucket, which connects most of a large near-duplicate cluster in linear time. Only lines
still outside their bucket's largest component are then compared with the rest of the bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm import bloom
from fleetgauge.llm.batches import Batches, slice_batches
from fleetgauge.llm.buckets import Entries, find_candidate_buckets
from fleetgauge.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_forest,
)
from fleetgauge.llm.frames import (
    document_key,
    earliest,
    limit_batch_bytes,
    text_or_empty,
    with_group_aggregates,
)
from fleetgauge.llm.minhash import WHITESPACE_CHARS, LineSimilarity
from fleetgauge.operators.joins import join_summaries
from fleetgauge.workspace import stage

LINES_PER_BLOCK = 256

_SPARK_HASH_SEED = 42
_TILE_COLUMNS = ("tile", "node", "label", "probe")


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Return each row's doc_id, deduplicated text, original num_lines, and zero-based removed_lines.

    Lines are split on line feeds and compared in full, ignoring surrounding whitespace. Each component keeps its first
    line in the document with the lowest id. Blank lines are always kept. Null and empty texts are returned unchanged,
    with zero lines. Null ids sort last. Rows with the same id and text are treated as one document and get the same
    result. Empty input returns no rows.

    Large buckets are compared in blocks of ``lines_per_block``, which bounds memory without affecting the result.
    """
    exploded_lines = F.posexplode(F.split(text_or_empty(), "\n")).alias(
        "line_no", "line"
    )
    lines = docs.select(document_key(), "text").select("doc", exploded_lines)
    lines = lines.filter(~_is_blank(F.col("line"))).withColumns(_line_hash_columns())
    first_occurrences = stage(
        lines.groupBy("member", "check").agg(earliest("line_no").alias("first"))
    )

    compute_entries = partial(_compute_band_entries, similarity=similarity)
    entries = find_candidate_buckets(
        _select_sanitized_texts(docs),
        compute_entries,
        first_occurrences.count() * similarity.bands,
    )
    candidates = _get_lines_at_positions(
        docs, first_occurrences.join(entries, "member", "left_semi").select("first.*")
    ).withColumns(_line_hash_columns())
    candidates = stage(candidates.withColumn("node", F.monotonically_increasing_id()))
    members = stage(
        _merge_buckets_by_pivot(entries).join(
            candidates.select("member", "node"), "member"
        )
    )
    texts = candidates.select("node", F.col("line").cast("binary"))

    pivot_components = connected_components(
        _verify_candidates(
            _build_pivot_tiles(members, lines_per_block), texts, similarity
        )
    )
    remaining_edges = _verify_candidates(
        _build_remaining_tiles(members, pivot_components, lines_per_block),
        texts,
        similarity,
    )
    components = connected_components(
        remaining_edges.distinct().union(pivot_components)
    )

    line_components = candidates.join(components, "node").select(
        "member", "check", "component"
    )
    positions = first_occurrences.join(
        line_components, ["member", "check"], "left"
    ).select("component", "first.*")
    representatives = (
        positions.filter(F.col("component").isNotNull())
        .groupBy("component")
        .agg(earliest("line_no").alias("first"))
    )
    singletons = positions.filter(F.col("component").isNull()).drop("component")
    return _rebuild_documents(docs, singletons.union(representatives.select("first.*")))


def _is_blank(line: Column) -> Column:
    """Check whether a line is blank. Trimming scans the whole line, so only lines with leading whitespace are trimmed."""
    return F.when(line < "!", F.btrim(line, F.lit(WHITESPACE_CHARS)) == "").otherwise(
        False
    )


def _line_hash_columns() -> dict[str, Column]:
    """Return a 128-bit line hash as two columns. Buckets use only the first, as a collision just adds a candidate."""
    return {"member": F.xxhash64("line"), "check": F.xxhash64(F.lit(1), "line")}


def _select_sanitized_texts(docs: DataFrame) -> DataFrame:
    """Select texts with invalid UTF-8 replaced as ``split`` does, so that Python and Spark see identical lines."""
    limit_batch_bytes(docs.sparkSession)
    return docs.select(F.make_valid_utf8(text_or_empty()).cast("binary").alias("text"))


def _get_lines_at_positions(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the distinct lines at the given (doc, line_no) positions. Joining on the line would skew on duplicates.

    Documents are Bloom-filtered before the join to avoid shuffling the whole corpus for a few lines.
    """
    positions_by_doc = stage(
        positions.groupBy("doc").agg(F.collect_list("line_no").alias("numbers"))
    )
    texts = bloom.apply_bloom_filter(
        docs.select(document_key(), "text"), positions_by_doc, "doc.text_hash"
    )
    matched_docs = texts.join(positions_by_doc.hint("shuffle_hash"), "doc").withColumn(
        "lines", F.split("text", "\n")
    )
    selected_lines = F.transform("numbers", lambda line_no: F.get("lines", line_no))
    return matched_docs.select(F.explode(selected_lines).alias("line")).distinct()


def _compute_band_entries(batches: Batches, similarity: LineSimilarity) -> Entries:
    whitespace = WHITESPACE_CHARS.encode()
    for batch in batches:
        lines = {
            line for text in batch["text"].to_pylist() for line in text.split(b"\n")
        }
        if lines := sorted(line for line in lines if line.strip(whitespace)):
            line_hashes = np.array(
                [xxh64_intdigest(line, _SPARK_HASH_SEED) for line in lines], np.uint64
            ).view(np.int64)
            keys = [
                similarity.band_keys(chunk["line"])
                for chunk in slice_batches([pa.record_batch({"line": lines})], "line")
            ]
            yield np.concatenate(keys).ravel(), np.repeat(line_hashes, similarity.bands)


def _merge_buckets_by_pivot(entries: DataFrame) -> DataFrame:
    """Merge buckets that share a pivot (their minimum member), using the pivot as the new bucket key.

    A pivot has at most one bucket per band. These overlap heavily, so merging them avoids redundant comparisons.
    """
    with_pivots = with_group_aggregates(
        entries, "bucket", "member", F.min("member").alias("pivot")
    )
    return with_pivots.groupBy(F.col("pivot").alias("bucket"), "member").agg(
        F.max("num_rows").alias("crowding")
    )


def _build_pivot_tiles(members: DataFrame, lines_per_block: int) -> DataFrame:
    """Build comparison tiles that pair a bucket's pivot with each block of its lines."""
    is_pivot = F.col("member") == F.col("bucket")
    num_blocks = F.ceil(F.col("crowding") / lines_per_block)
    assigned_block = F.array(F.pmod(F.xxhash64("node"), num_blocks))
    blocks = F.when(is_pivot, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        assigned_block
    )
    assignments = members.withColumn("block", F.explode(blocks))
    return assignments.select(
        F.struct("bucket", "block"), "node", "node", is_pivot
    ).toDF(*_TILE_COLUMNS)


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, lines_per_block: int
) -> DataFrame:
    """Build two-block tiles that compare each outlier (a line outside the largest component) with its whole bucket."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("main"),
        F.max("count").alias("num_main"),
        F.sum("count").alias("num_rows"),
    )
    # Two-line buckets were already resolved by the pivot comparison.
    unresolved_buckets = stage(
        buckets.filter(F.col("num_rows") > F.greatest("num_main", F.lit(2)))
    )

    is_outlier = F.col("component") != F.col("main")
    num_outlier_blocks = F.ceil(
        (F.col("num_rows") - F.col("num_main")) / lines_per_block
    )
    num_main_blocks = F.ceil(F.col("num_main") / lines_per_block)
    node_hash = F.xxhash64("node")
    block = F.when(is_outlier, F.pmod(node_hash, num_outlier_blocks)).otherwise(
        num_outlier_blocks + F.pmod(node_hash, num_main_blocks)
    )
    num_paired_blocks = F.when(
        is_outlier, num_outlier_blocks + num_main_blocks
    ).otherwise(num_outlier_blocks)
    assignments = join_summaries(
        labelled, unresolved_buckets, ["bucket"], identity=["node"]
    ).withColumns({"stray": is_outlier, "block": block})
    assignments = assignments.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    )
    tile = F.struct(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        assignments.filter("block != partner")
        .select(tile, "node", "component", "stray")
        .toDF(*_TILE_COLUMNS)
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return edges between the labels of similar lines, comparing each probe with every other line in its tile."""
    probes_first = F.sort_array(
        F.collect_list(F.struct("probe", "label", "line")), asc=False
    )
    tiles = assignments.join(texts, "node").repartition("tile").groupBy("tile")
    tiles = tiles.agg(
        probes_first.alias("entries"), F.sum(F.octet_length("line")).alias("size")
    ).drop("tile")
    return tiles.mapInArrow(
        partial(_find_similarity_edges, similarity=similarity), EDGE_SCHEMA
    )


def _find_similarity_edges(batches: Batches, similarity: LineSimilarity) -> Batches:
    for batch in slice_batches(batches, "size"):
        is_probe, labels, lines = batch["entries"].flatten().flatten()
        sizes = batch["entries"].value_lengths().to_numpy()
        stops = np.repeat(np.cumsum(sizes), sizes) * is_probe.to_numpy(
            zero_copy_only=False
        )
        left, right = similarity.similar_pairs(lines, stops)
        yield build_spanning_forest(labels.to_numpy()[left], labels.to_numpy()[right])


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    empty_indices = F.array().cast("array<int>")
    lines = F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())
    split_docs = docs.select(
        document_key(), F.col("text").isNotNull().alias("present"), lines.alias("lines")
    )
    # A document's lines are spread across all tasks, so map-side aggregation would not reduce the shuffle.
    retained_by_doc = (
        retained_lines.repartition("doc")
        .groupBy("doc")
        .agg(F.collect_list("line_no").alias("kept"))
    )
    split_docs = split_docs.join(retained_by_doc, "doc", "left")
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, line_no: F.when(_is_blank(line), line_no))
    )
    split_docs = split_docs.withColumn(
        "kept", F.sort_array(F.concat(F.coalesce("kept", empty_indices), blank_indices))
    )
    text = F.array_join(
        F.transform("kept", lambda line_no: F.get("lines", line_no)), "\n"
    )
    return split_docs.select(
        "doc.doc_id",
        F.when(F.col("present"), text).alias("text"),
        F.size("lines").alias("num_lines"),
        F.array_except(F.transform("lines", lambda _, line_no: line_no), "kept").alias(
            "removed_lines"
        ),
    )
