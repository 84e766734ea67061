"""Toxicity classification using positive-unlabelled (PU) learning, which requires no negative examples.

Unlabelled text contains a known fraction of toxic documents, the class prior. The risk on clean text is therefore the
risk on unlabelled text minus the prior times the risk on toxic text. Overfitting drives this estimate negative, so
training applies a corrective step whenever that happens (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017). The model is linear, and its features (``cues``) are words and word stems
overrepresented in the toxic examples.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_parent_indices,
    slice_batches,
)
from fleetgauge.llm.frames import limit_batch_bytes, text_bytes, text_or_empty
from fleetgauge.llm.positive_unlabelled import SparseMatrix, fit, predict_probabilities
from fleetgauge.llm.words import Words
from fleetgauge.workspace import stage

THRESHOLD = 0.7
MAX_POSITIVES = 8_000
MAX_UNLABELLED = 32_000
MAX_FEATURES = 2048

_STEM_LENGTHS = (4, 5, 6, 7)
# Feature selection thresholds: document frequency in toxic examples, lift over unlabelled text, and test statistic.
_MIN_POSITIVES = 3
_MIN_LIFT = 2.0
_MIN_SIGNIFICANCE = 8.0
# Feature values are scaled down above this word count, because longer texts match more features by chance.
_FULL_WEIGHT_WORDS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with sorted feature hashes (``cues``) and one weight per feature, followed by the intercept."""

    cues: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability, from 0 to 1, of each text in a binary array."""
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        scores = [
            predict_probabilities(
                _build_feature_matrix(batch["text"], self.cues), self.weights
            )
            for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit the model on the ``text`` of both inputs. ``prior`` is the toxic fraction of distinct unlabelled texts.

    Training uses at most ``max_positives`` and ``max_unlabelled`` distinct, untruncated texts. Sampling is hash-based,
    so duplicates, row order and partitioning do not affect the result. Feature selection runs in Spark, and at most
    ``max_features`` feature values per sampled text are collected to the driver. With no positives, the model
    predicts the prior for every text.
    """
    text_dfs = [df.select("text") for df in (positives, unlabelled)]
    sampled_hashes = _sample_training_hashes(
        *[stage(df.select(_sampling_hash()).distinct()) for df in text_dfs],
        max_positives,
        max_unlabelled,
    )
    return _fit_model(
        text_dfs[0].union(text_dfs[1]), sampled_hashes, prior, max_features
    )


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit the model as in ``train``, using a ``labels`` table of (doc_id, toxic).

    Documents with toxic = 1 are the positives, and all documents form the unlabelled set. If ``prior`` is omitted, it
    is estimated from the toxic fraction of the labels, which should then come from a random audit. Negative labels
    are used only for this estimate. Null labels and ids are ignored, and a text with conflicting labels is toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    hashed_docs = docs.select("doc_id", _sampling_hash()).join(
        stage(doc_labels), "doc_id", "left"
    )
    text_labels = stage(hashed_docs.groupBy("draw").agg(F.max("toxic").alias("toxic")))
    num_toxic, num_labelled = text_labels.agg(
        F.count_if("toxic"), F.count("toxic")
    ).first()
    sampled_hashes = _sample_training_hashes(
        text_labels.filter("toxic"), text_labels, max_positives, max_unlabelled
    )
    return _fit_model(
        docs,
        sampled_hashes,
        (num_toxic + 1) / (num_labelled + 2) if prior is None else prior,
        max_features,
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with the toxicity probability from 0 to 1, without a shuffle.

    The score depends only on the full text, so ids may be null or duplicated. A null or empty text gets the same
    score as any text with no matching features.
    """
    limit_batch_bytes(docs.sparkSession)
    return docs.withColumn("score", _score_toxicity(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    limit_batch_bytes(docs.sparkSession)
    return docs.filter(_score_toxicity(model) < threshold)


def _score_toxicity(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return model.scores(texts)

    return predict_toxicity(text_bytes())


def _sampling_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("draw")


def _sample_training_hashes(
    positives: DataFrame, unlabelled: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    """Select the smallest of each input's distinct hashes.

    Hashes are uniformly distributed, so a threshold filter can discard most rows before sorting.
    """

    def select_smallest_hashes(
        hashes: DataFrame, sample_size: int, is_positive: bool
    ) -> DataFrame:
        fraction = (2 * sample_size + 100) / max(hashes.count(), 1)
        candidates = hashes.filter(
            F.col("draw") <= (fraction - 0.5) * 2.0**64
        ).select("draw", F.lit(is_positive).alias("positive"))
        return candidates.orderBy("draw").limit(sample_size)

    return stage(
        select_smallest_hashes(positives, max_positives, True).union(
            select_smallest_hashes(unlabelled, max_unlabelled, False)
        )
    )


def _fit_model(
    docs: DataFrame, sampled_hashes: DataFrame, prior: float, max_features: int
) -> ToxicityModel:
    if not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1")
    limit_batch_bytes(docs.sparkSession)
    sample = stage(
        docs.select(_sampling_hash(), text_bytes())
        .join(F.broadcast(sampled_hashes), "draw")
        .distinct()
    )
    # Cap the lift threshold: even a feature exclusive to toxic text has a lift of only 1 / prior over unlabelled text.
    features = _select_features(sample, min(_MIN_LIFT, prior**-0.5), max_features)
    schema = "draw bigint, positive boolean, cues array<int>, strengths array<float>"
    table = sample.mapInArrow(
        partial(_vectorize_examples, cues=features), schema
    ).toArrow()
    table = table.sort_by([("positive", "ascending"), ("draw", "ascending")])
    feature_indices, feature_values = (
        table[name].combine_chunks() for name in ("cues", "strengths")
    )
    row_indices = lengths_to_parent_indices(feature_indices.value_lengths().to_numpy())
    feature_matrix = SparseMatrix(
        row_indices,
        feature_indices.flatten().to_numpy(),
        feature_values.flatten().to_numpy(),
        (len(table), len(features)),
    )
    return ToxicityModel(
        features, fit(feature_matrix, table["positive"].to_numpy().astype(bool), prior)
    )


def _select_features(
    sample: DataFrame, min_lift: float, max_features: int
) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic examples, using a likelihood-ratio test."""
    partial_counts = sample.mapInArrow(
        _count_features, "feature bigint, positives bigint, texts bigint"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("positives", "texts")]
    counts = stage(partial_counts.groupBy("feature").agg(*sum_exprs))
    total_positive_count, total_count = counts.agg(*sum_exprs).first()
    if not total_positive_count or total_positive_count == total_count:
        return np.empty(0, np.int64)
    positive_fraction = total_positive_count / total_count
    positive_count = F.col("positives")
    unlabelled_count = F.col("texts") - F.col("positives")

    def compute_log_likelihood_term(count: Column, expected_fraction: float) -> Column:
        return count * F.ln(
            F.greatest(count, F.lit(1)) / (F.col("texts") * expected_fraction)
        )

    g_statistic = 2 * (
        compute_log_likelihood_term(positive_count, positive_fraction)
        + compute_log_likelihood_term(unlabelled_count, 1 - positive_fraction)
    )
    is_overrepresented = (positive_count >= _MIN_POSITIVES) & (
        positive_count / positive_fraction
        >= min_lift * unlabelled_count / (1 - positive_fraction)
    )
    candidates = counts.filter(is_overrepresented & (g_statistic >= _MIN_SIGNIFICANCE))
    return np.sort(
        candidates.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every word and stem occurrence."""
    length_masks = [words.lengths >= stem_length for stem_length in _STEM_LENGTHS]
    stem_hashes = [
        ~words.hashes(stem_length)[mask]
        for stem_length, mask in zip(_STEM_LENGTHS, length_masks)
    ]
    stem_row_indices = [words.text_numbers[mask] for mask in length_masks]
    return np.concatenate([words.text_numbers, *stem_row_indices]), np.concatenate(
        [words.hashes(), *stem_hashes]
    )


def _count_features(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", 1 << 20):
        row_indices, features = _extract_features(Words(batch["text"]))
        encoded_features = pa.array(features).dictionary_encode()
        packed_keys = np.sort(row_indices << 32 | encoded_features.indices.to_numpy())
        row_indices, feature_indices = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) != 0], 1 << 32
        )
        is_positive = batch["positive"].to_numpy(zero_copy_only=False)[row_indices]
        counts = [
            np.bincount(indices, minlength=len(encoded_features.dictionary))
            for indices in (feature_indices[is_positive], feature_indices)
        ]
        yield pa.record_batch(
            [encoded_features.dictionary, *counts], ["feature", "positives", "texts"]
        )


def _build_feature_matrix(texts: pa.Array, cues: np.ndarray) -> SparseMatrix:
    words = Words(texts)
    row_indices, features = _extract_features(words)
    feature_indices = pc.index_in(features, pa.array(cues)).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        row_indices[feature_indices >= 0] << 32 | feature_indices[feature_indices >= 0],
        return_counts=True,
    )
    row_indices, feature_indices = np.divmod(packed_keys, 1 << 32)
    length_norms = np.sqrt(np.maximum(np.diff(words.bounds) / _FULL_WEIGHT_WORDS, 1))
    return SparseMatrix(
        row_indices,
        feature_indices,
        np.log2(1 + counts) / length_norms[row_indices],
        (len(texts), len(cues)),
    )


def _vectorize_examples(batches: Batches, cues: np.ndarray) -> Batches:
    for batch in slice_batches(batches, "text"):
        feature_matrix = _build_feature_matrix(batch["text"], cues)
        offsets = np.searchsorted(feature_matrix.rows, np.arange(batch.num_rows + 1))
        columns = [
            to_list_array(feature_matrix.columns.astype(np.int32), offsets),
            to_list_array(feature_matrix.values.astype(np.float32), offsets),
        ]
        yield pa.record_batch(
            [batch["draw"], batch["positive"], *columns],
            ["draw", "positive", "cues", "strengths"],
        )
