"""Test the pipeline end to end on synthetic cases. The insults are made up for the test."""

import random

import pytest

import corpus_pipeline
from fleetgauge.workspace import stage
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

BENCHMARK_ITEM = generate_text(30, seed=1)


def write_input_data(spark, folder, docs: list[tuple], labels: list[tuple]) -> str:
    with_conflicting_columns(documents(spark, docs)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, "doc_id bigint, toxic bigint", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_exactly_its_target_documents(spark, tmp_path):
    rng = random.Random(11)
    words = generate_text(400, seed=2).split()
    texts = {doc_id: " ".join(rng.choices(words, k=60)) for doc_id in range(400)}
    toxic_ids = set(range(0, 400, 8))
    texts |= {doc_id: f"blorgface {texts[doc_id]} snarfwit" for doc_id in toxic_ids}
    long_text = generate_text(20_000, seed=3)
    texts |= {
        500: texts[1].replace("a", "A"),
        501: long_text,
        502: f"{long_text} more",
        503: f"{texts[2]} {BENCHMARK_ITEM}",
    }
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(200)]
    folder = write_input_data(spark, tmp_path, list(texts.items()), labels)

    docs_df, remaining_ids = spark.read.parquet(f"{folder}/documents.parquet"), set(
        texts
    )
    for (_, run_stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {1}, {502}, {503}]
    ):
        filtered_df, remaining_ids = (
            stage(run_stage(spark, docs_df, folder)),
            remaining_ids - removed_ids,
        )
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(
            filtered_df.select("doc_id", "text"),
            [(doc_id, texts[doc_id]) for doc_id in remaining_ids],
        )
        docs_df = filtered_df
    assert {
        piece.doc_id
        for piece in corpus_pipeline.pack_windows(spark, docs_df, folder).collect()
    } == remaining_ids


@pytest.mark.parametrize(
    ("docs", "packed"),
    [(EDGE_CASE_DOCS, [None, -(2**63), 2, 4, 5, 5, 2**63 - 1]), ([], [])],
)
def test_edge_case_rows_and_empty_input(spark, tmp_path, docs, packed):
    pieces_df = corpus_pipeline.run(
        spark, write_input_data(spark, tmp_path, docs, [(4, 0), (None, 1), (5, None)])
    )
    assert [
        piece.doc_id
        for piece in pieces_df.filter("start = 0").orderBy("doc_id").collect()
    ] == packed
