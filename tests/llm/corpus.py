"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Column names that the operators use internally, plus some that require escaping.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "key",
        "KEY_",
        "record",
        "block",
        "rank",
        "count",
        "group",
        "part",
        "position",
        "start",
        "length",
    ),
    *(
        "offset",
        "ids",
        "line",
        "lines",
        "kept",
        "member",
        "node",
        "leader",
        "fingerprint",
        "score",
        "draw",
        "toxic",
    ),
    *(
        "positive",
        "words",
        "host",
        "path",
        "name",
        "item",
        "turn_key",
        "a.b",
        "odd `name`",
    ),
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(150_000, seed=0)

EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "The same row twice"),
    (4, "The same row twice"),
    (5, "One id, a first text"),
    (5, "Shared with quite another"),
    (None, "Nobody numbered this document"),
    (None, None),
    (-(2**63), "Ünïcode 漢字 🙂 and a \0 in between"),
    (2**63 - 1, LONG_TEXT),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with three partitions. Supports bigint, string and binary columns."""
    arrow_types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow_schema = pa.schema(
        [
            (name, arrow_types[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows."""
    return table(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMN_NAMES`` columns, plus a map column, which Spark can neither hash nor compare."""
    extra_columns = [
        F.lit(None if len(name) % 2 else name).cast("string").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("extras")
    )


def make_edge_case_docs_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_DOCS`` with conflicting columns added."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in ``data_dir`` without Spark."""
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_texts(texts: Iterable[str | None], end_id: int) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``end_id`` to its token ids."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components
