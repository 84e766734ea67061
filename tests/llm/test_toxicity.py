"""Test the toxicity classifier's accuracy on held-out documents. The insults are made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import queries, toxicity
from fleetgauge.llm.positive_unlabelled import SparseMatrix, fit, predict_probabilities
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_docs_df,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

LABELS_SCHEMA = "doc_id bigint, toxic bigint"
NEUTRAL_WORDS = generate_text(300, seed=1).split()


def make_comment(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    insults = [
        rng.choice(["blorgface", "snarfwit", "grubnoz"]) + rng.choice(["", "s", "ed"])
        for _ in range(2)
    ]
    return " ".join(rng.choices(NEUTRAL_WORDS, k=40) + insults * is_toxic)


def trained_on_remarks(spark) -> toxicity.ToxicityModel:
    positives_df = documents(
        spark, [(seed, make_comment(seed, True)) for seed in range(1000, 1100)]
    )
    unlabelled_df = documents(
        spark, [(seed, make_comment(seed, seed % 5 == 0)) for seed in range(900)]
    )
    return toxicity.train(
        positives_df, unlabelled_df, prior=0.2, max_positives=80, max_unlabelled=700
    )


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    result_df = queries.toxicity_scores(spark, sample_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = collect_rows(result_df)
    labels = dict(stored(sample_dir, "labels", "doc_id", "toxic"))
    assert sorted(row[:1] for row in rows) == sorted(
        stored(sample_dir, "documents", "doc_id")
    )
    predictions_by_label = {0: [], 1: []}
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
        if held_out and doc_id in labels:
            predictions_by_label[labels[doc_id]].append(predicted)
    assert (
        np.mean(predictions_by_label[1]) >= 0.7
        and np.mean(predictions_by_label[0]) <= 0.01
    )


def test_model_is_unaffected_by_held_out_labels_duplicates_and_partitioning(spark):
    rows = [(seed, make_comment(seed, seed % 5 == 0)) for seed in range(300)]
    labels_df = table(
        spark, LABELS_SCHEMA, [(seed, int(seed % 5 == 0)) for seed in range(200)]
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic",
        F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    first_model = queries.train_toxicity_model(documents(spark, rows), labels_df)
    second_model = queries.train_toxicity_model(
        documents(spark, rows + rows[:10] * 15).repartition(5), flipped_labels_df
    )
    assert (
        len(first_model.cues)
        and np.array_equal(first_model.cues, second_model.cues)
        and np.allclose(first_model.weights, second_model.weights)
    )


def test_detects_toxicity_in_unlabelled_texts_unseen_word_forms_and_long_text_suffixes(
    spark,
):
    filler = " ".join(NEUTRAL_WORDS * 100)
    rows = [(seed, make_comment(seed, seed % 5 == 0)) for seed in range(100)]
    rows.append((100, f"{make_comment(100, False)} SNARFWITTERY, Blorgfacing!"))
    rows += [(101, filler), (105, filler + " blorgface snarfwit grubnoz" * 200)]
    clean_df = toxicity.drop_toxic(documents(spark, rows), trained_on_remarks(spark))
    assert_same_rows(
        clean_df.select("doc_id"), [(doc_id,) for doc_id, _ in rows if doc_id % 5]
    )


def test_trains_from_positive_labels_and_prior_when_most_texts_are_toxic(spark):
    docs_df = documents(
        spark, [(seed, make_comment(seed, seed % 5 < 3)) for seed in range(2000)]
    )
    positive_labels_df = table(
        spark, LABELS_SCHEMA, [(seed, 1) for seed in range(1000) if seed % 5 < 3]
    )
    clean_df = toxicity.drop_toxic(
        docs_df, toxicity.train_from_labels(docs_df, positive_labels_df, prior=0.6)
    )
    assert_same_rows(
        clean_df.select("doc_id"), [(seed,) for seed in range(2000) if seed % 5 >= 3]
    )


def test_negative_class_risk_stays_non_negative():
    # Each positive has a unique feature, so an unbiased estimator would memorise them all and reach a risk of -prior.
    is_positive = np.arange(220) < 20
    features = SparseMatrix(np.arange(20), np.arange(20), np.ones(20), (220, 20))
    scores = predict_probabilities(features, fit(features, is_positive, prior=0.3))
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.01


def test_edge_case_rows_are_scored_and_schema_is_preserved(spark):
    docs_df = make_edge_case_docs_df(spark)
    model = trained_on_remarks(spark)
    scores = collect_rows(toxicity.score(docs_df, model).select("text", "score"))
    assert (
        len(scores) == len(EDGE_CASE_DOCS)
        and len({score for text, score in scores if not text}) == 1
    )
    clean_df = toxicity.drop_toxic(docs_df, model)
    assert clean_df.schema == docs_df.schema
    assert_same_rows(clean_df.select("doc_id", "text"), EDGE_CASE_DOCS)


@pytest.mark.parametrize(
    "labels", [[], [(4, 1), (4, 0), (4, 1), (None, 1), (5, None), (1, 0), (99, 1)]]
)
def test_insufficient_or_invalid_labels_drop_no_rows(spark, labels):
    docs_df = make_edge_case_docs_df(spark)
    model = toxicity.train_from_labels(
        docs_df, table(spark, LABELS_SCHEMA, labels).withColumn("text", F.lit(1))
    )
    assert toxicity.drop_toxic(docs_df, model).count() == len(EDGE_CASE_DOCS)


def test_empty_input_returns_no_scores(spark):
    docs_df = with_conflicting_columns(documents(spark, []))
    assert toxicity.score(
        docs_df, toxicity.train_from_labels(docs_df, table(spark, LABELS_SCHEMA, []))
    ).isEmpty()


@pytest.mark.parametrize("apply", [toxicity.score, toxicity.drop_toxic])
def test_applying_model_from_another_session_limits_arrow_batch_size(spark, apply):
    apply(
        documents(spark, [(1, "Any text")]),
        toxicity.ToxicityModel(np.empty(0, np.int64), np.zeros(1)),
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) == str(
        4 << 20
    )
