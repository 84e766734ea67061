"""Process raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last only filter rows and preserve every input column.
Null and empty texts are duplicates of each other, so one of them is packed as a single end token. Duplicate rows are
removed, rows with a null id get no special handling, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm import decontamination, exact_dedup, packing, simhash, toxicity
from fleetgauge.llm.queries import (
    PACKED_END_ID,
    read_table,
    train_toxicity_model,
    with_checksums,
)
from fleetgauge.session import build_session
from fleetgauge.sources.storage import require_empty
from fleetgauge.workspace import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and the labels in ``sf_dir``, then drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash near-duplicate cluster (3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into windows of at most 2048, returning one row per chunk with its token ids and checksum."""
    return with_checksums(packing.pack_documents(docs, PACKED_END_ID))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with build_session("fleetgauge-corpus") as spark:
        require_empty(spark, args.output)
        run(spark, args.data).write.mode("append").parquet(args.output)


if __name__ == "__main__":
    main()
