"""Exact deduplication using composable polynomial fingerprints, verified by comparing texts chunk by chunk.

A text's fingerprint is its length and, for each of two primes p, the sum of ``byte[i] * HASH_BASE ** i`` modulo p. Each
chunk can be hashed independently and multiplied by ``HASH_BASE ** offset`` to account for its position. This allows
the chunks of a very large document to be hashed in separate tasks and combined with a sum.
"""

import hashlib
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import bloom
from fleetgauge.llm.batches import Batches, slice_batches
from fleetgauge.llm.frames import (
    DOCUMENT_KEY_SCHEMA,
    select_one_row_per_key,
    select_keyed_texts,
    with_group_aggregates,
)
from fleetgauge.operators.joins import join_summaries
from fleetgauge.workspace import stage

CHUNK_BYTES = 1 << 16
# The two largest primes below 2 ** 31, so that a chunk's sum fits in 64 bits.
PRIMES = (2147483647, 2147483629)
HASH_BASE = 1103515245

_MAX_CHUNK_BYTES = 1 << 24
_COMPARED_BYTES_PER_TASK = 1 << 30
_BATCH_BYTES = 1 << 22
_CHUNK_SCHEMA = "offset bigint, chunk binary, length bigint, text_sha256 string, terms array<bigint>"


def find_exact_duplicate_groups(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the normalized text's SHA-256 (for auditing) for each document.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. Each group keeps its
    largest id, or a null id if it has no other. Rows with the same id and text count as one document and produce one
    output row. Ties on id are broken by text hash. Empty input returns no rows.

    Fingerprints only generate candidate groups, so neither ``chunk_bytes`` nor ``primes`` affects the result.
    """
    return _group_duplicates(docs, chunk_bytes, primes).select(
        "doc.doc_id",
        F.col("leader.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc") == F.col("leader")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Keep only the representative row of each ``find_exact_duplicate_groups`` group, preserving all columns."""
    return select_one_row_per_key(
        docs,
        _group_duplicates(docs, chunk_bytes, PRIMES).filter(
            F.col("doc") == F.col("leader")
        ),
    )


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: Sequence[int] = PRIMES
) -> DataFrame:
    """Return each document's ``doc`` key, ``fingerprint`` (independent of chunk size) and text_sha256.

    Single-chunk texts are hashed during the scan. Only chunks of longer texts are shuffled, to distribute the work.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {_MAX_CHUNK_BYTES}")
    hash_chunks = partial(_compute_hash_terms, chunk_bytes=chunk_bytes, primes=primes)
    chunks = select_keyed_texts(docs).mapInArrow(
        lambda batches: hash_chunks(
            _split_into_chunks(batches, chunk_bytes), max_length=chunk_bytes
        ),
        f"{DOCUMENT_KEY_SCHEMA}, {_CHUNK_SCHEMA}",
    )
    terms = chunks.distinct().mapInArrow(
        hash_chunks, f"{DOCUMENT_KEY_SCHEMA}, {_CHUNK_SCHEMA}"
    )
    sums = [
        (F.sum(F.col("terms")[i]) % prime).alias(f"hash_{i}")
        for i, prime in enumerate(primes)
    ]
    return terms.groupBy("doc", "length", "text_sha256").agg(
        F.struct("length", *sums).alias("fingerprint")
    )


def _group_duplicates(
    docs: DataFrame, chunk_bytes: int, primes: Sequence[int]
) -> DataFrame:
    """Return doc, text_sha256, the duplicate group's representative (``leader``) and group_size for each document."""
    fingerprints = stage(compute_fingerprints(docs, chunk_bytes, primes))
    candidates = _assign_representatives(fingerprints)
    confirmed = candidates.select("doc", "leader").limit(0)
    while (
        not candidates.isEmpty()
    ):  # A second pass is needed only after a fingerprint collision.
        comparisons = stage(
            _compare_with_representatives(candidates, docs, chunk_bytes)
        )
        confirmed = confirmed.union(comparisons.filter("equal").select("doc", "leader"))
        candidates = _assign_representatives(comparisons.filter(~F.col("equal")))

    return fingerprints.join(
        with_group_aggregates(confirmed, "leader", "doc"), "doc", "left"
    ).withColumns(
        {
            "leader": F.coalesce("leader", "doc"),
            "group_size": F.coalesce("num_rows", F.lit(1)),
        }
    )


def _assign_representatives(fingerprints: DataFrame) -> DataFrame:
    """Return the documents that share a fingerprint, with each group's largest key as its representative."""
    with_representatives = with_group_aggregates(
        fingerprints.select("doc", "fingerprint"),
        "fingerprint",
        "doc",
        F.max("doc").alias("leader"),
    )
    return stage(with_representatives.filter(F.col("num_rows") > 1))


def _compare_with_representatives(
    candidates: DataFrame, docs: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Check whether each document equals its representative, joining chunk by chunk to avoid buffering full texts."""
    texts = bloom.apply_bloom_filter(
        select_keyed_texts(docs), candidates, "doc.text_hash"
    )
    texts = texts.join(candidates.hint("shuffle_hash"), "doc")
    passthrough_schema = texts.drop("text").schema.toDDL()
    chunks = stage(
        texts.mapInArrow(
            partial(_split_into_chunks, chunk_bytes=chunk_bytes),
            f"{passthrough_schema}, {_CHUNK_SCHEMA}",
        )
    )
    reference_chunks = chunks.filter(F.col("doc") == F.col("leader"))
    reference_chunks = stage(
        reference_chunks.select(
            "leader", "offset", "num_rows", F.col("chunk").alias("model")
        ).distinct()
    )
    rows_per_task = _COMPARED_BYTES_PER_TASK // chunk_bytes
    chunk_pairs = join_summaries(
        chunks.drop("num_rows"),
        reference_chunks,
        ["leader", "offset"],
        "num_rows",
        rows_per_task,
        identity=["doc"],
    )
    is_equal = F.col("chunk") == F.col("model")
    return chunk_pairs.groupBy("doc", "fingerprint", "leader").agg(
        F.bool_and(is_equal).alias("equal")
    )


def _split_into_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    """Split lowercased texts into unhashed chunks, preserving other columns. An empty text yields one empty chunk."""
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        rows = []
        for row_index, text in enumerate(map(bytes.lower, batch["text"].to_pylist())):
            digest = hashlib.sha256(text).hexdigest()
            offsets = range(0, max(len(text), 1), chunk_bytes)
            rows += [
                (
                    row_index,
                    offset,
                    text[offset : offset + chunk_bytes],
                    len(text),
                    digest,
                )
                for offset in offsets
            ]
        row_indices, *columns = map(pa.array, zip(*rows))
        passthrough = batch.drop_columns("text").take(row_indices)
        columns = [
            *passthrough.columns,
            *columns,
            pa.nulls(len(rows), pa.list_(pa.int64())),
        ]
        yield pa.record_batch(
            columns,
            [
                *passthrough.column_names,
                "offset",
                "chunk",
                "length",
                "text_sha256",
                "terms",
            ],
        )


def _compute_hash_terms(
    batches: Batches,
    chunk_bytes: int,
    primes: Sequence[int],
    max_length: float = np.inf,
) -> Batches:
    """Replace chunks with their offset-adjusted hash terms, for texts of at most ``max_length`` bytes."""
    powers = np.array([_compute_modular_powers(prime, chunk_bytes) for prime in primes])
    for batch in batches:
        chunks = batch["chunk"].to_pylist()
        terms = batch["terms"].to_pylist()
        for row, (offset, length) in enumerate(
            zip(batch["offset"].to_pylist(), batch["length"].to_pylist())
        ):
            if chunks[row] is not None and length <= max_length:
                hashes = (
                    powers[:, : len(chunks[row])] @ np.frombuffer(chunks[row], np.uint8)
                ).tolist()
                terms[row] = [
                    value * pow(HASH_BASE, offset, prime) % prime
                    for value, prime in zip(hashes, primes)
                ]
                chunks[row] = None
        updated_columns = {
            "chunk": pa.array(chunks, pa.binary()),
            "terms": pa.array(terms, pa.list_(pa.int64())),
        }
        yield pa.record_batch(
            {
                name: updated_columns.get(name, batch[name])
                for name in batch.column_names
            }
        )


def _compute_modular_powers(prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(HASH_BASE, len(powers), prime) % prime)
    return powers[:count]
