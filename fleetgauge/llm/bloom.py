"""A size-bounded Bloom filter, built with Spark and probed with NumPy, for pruning non-matching rows before a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 28

_MIN_BITS = 1 << 22
_BITS_PER_HASH = 32
_NUM_PROBES = 8
_LOW_32_BITS_MASK = 0xFFFFFFFF


def build_bloom_filter(hashes_df: DataFrame, max_bits: int = MAX_BITS) -> np.ndarray:
    """Build a Bloom filter from one column of uniformly distributed 64-bit hashes. ``max_bits`` must be a power of two.

    The size is capped at ``max_bits``, 32 MB by default. At that size, the false positive rate rises beyond eight
    million hashes, but there are never false negatives.
    """
    num_bits = min(
        max(1 << (hashes_df.count() * _BITS_PER_HASH).bit_length(), _MIN_BITS), max_bits
    )
    low = hashes_df[0].bitwiseAND(_LOW_32_BITS_MASK)
    high = F.shiftright(hashes_df[0], 32)
    bit_indices = F.explode(
        F.array(
            *[
                (low + probe * high).bitwiseAND(num_bits - 1)
                for probe in range(_NUM_PROBES)
            ]
        )
    )
    bits_by_word = hashes_df.select(bit_indices.alias("bit")).groupBy(
        F.shiftright("bit", 6)
    )
    nonzero_words = bits_by_word.agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))"))
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap


def apply_bloom_filter(df: DataFrame, wanted: DataFrame, hash_col: str) -> DataFrame:
    """Keep rows whose ``hash_col`` value may be in ``wanted``. A join is still needed to remove false positives."""
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(
        build_bloom_filter(wanted.select(hash_col))
    )

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        mask = np.zeros(len(hashes), bool)
        mask[probe_bloom_filter(broadcast_bitmap.value, hashes.to_numpy())] = True
        return pa.array(mask)

    # Mark the UDF nondeterministic so Spark does not infer the same filter for the other side of the join.
    return df.filter(might_contain.asNondeterministic()(hash_col))


def probe_bloom_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the ``hashes`` that may be in the filter."""
    candidate_indices = np.arange(len(hashes))
    for probe in range(_NUM_PROBES):
        bit_indices = ((hashes & _LOW_32_BITS_MASK) + probe * (hashes >> 32)) & (
            len(bitmap) * 64 - 1
        )
        hits = np.flatnonzero(bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1)
        candidate_indices = candidate_indices[hits]
        hashes = hashes[hits]
    return candidate_indices
