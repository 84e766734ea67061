"""Two-component Gaussian mixture model of each device's fast and slow operating modes.

Spark aggregates each device's durations into at most 128 bins, each with its exact count, mean and variance.
Expectation maximisation (EM) runs on those bins, and Spark then scores the result on the unbinned durations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import or_zero, ratio
from fleetgauge.operators.joins import join_summaries
from fleetgauge.operators.trimming import DURATION
from fleetgauge.workspace import materialize

MIN_STDDEV = 0.1
PARAMETERS = ("fast_mean", "fast_stddev", "slow_mean", "slow_stddev", "slow_share")

_BINS_PER_SIDE = 64
_BINS_PER_STDDEV = 16
_ITERATIONS = 100
_MIN_MODE_WEIGHT = 1e-3
_DEVICES_PER_FIT = 256
_CANDIDATES = ("single", "halves", "fitted")


def fit_duration_mixtures(inliers: DataFrame) -> DataFrame:
    """Return each device's mixture ``PARAMETERS`` and the mean log-likelihood of its durations.

    Selects the highest-likelihood candidate among the EM fit, its initialisation (one Gaussian on each side of
    the mean) and a single Gaussian, so binning can never make the result worse than the latter two.
    """
    durations = materialize(inliers.select("device_id", F.col(DURATION).cast("double")))
    device_stats = durations.groupBy("device_id").agg(
        F.count("*").alias("num_rows"),
        F.avg(DURATION).alias("centre"),
        F.stddev_pop(DURATION).alias("spread"),
    )
    bin_offset = or_zero(
        F.ceil(
            ratio(F.col(DURATION) - F.col("centre"), F.col("spread")) * _BINS_PER_STDDEV
        )
    )
    bin_index = F.least(
        F.greatest(bin_offset + _BINS_PER_SIDE - 1, F.lit(0)),
        F.lit(2 * _BINS_PER_SIDE - 1),
    )
    histograms = (
        join_summaries(durations, materialize(device_stats), ["device_id"])
        .groupBy("device_id", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("size"),
            F.avg(DURATION).alias("mean"),
            F.var_pop(DURATION).alias("variance"),
        )
        .groupBy("device_id")
        .agg(
            F.sum("size").alias("num_rows"),
            F.collect_list(F.struct("bin", "size", "mean", "variance")).alias("bins"),
        )
    )
    parameter_ddl = ", ".join(
        f"{candidate}_{name} double" for candidate in _CANDIDATES for name in PARAMETERS
    )
    candidates = histograms.mapInArrow(
        _fit_candidates, f"device_id string, num_rows bigint, {parameter_ddl}"
    )

    def score_candidate(candidate: str) -> Column:
        parameters = [F.col(f"{candidate}_{name}") for name in PARAMETERS]
        parameter_aggs = [
            F.max(parameter).alias(name)
            for parameter, name in zip(parameters, PARAMETERS)
        ]
        return F.struct(
            F.avg(_log_density(*parameters)).alias("log_likelihood"), *parameter_aggs
        )

    by_device = join_summaries(
        durations, materialize(candidates), ["device_id"]
    ).groupBy("device_id")
    best = by_device.agg(
        F.count("*").alias("num_kept"),
        F.greatest(*map(score_candidate, _CANDIDATES)).alias("best"),
    )
    return best.select(
        "device_id",
        "num_kept",
        *[f"best.{name}" for name in (*PARAMETERS, "log_likelihood")],
    )


def _log_density(
    fast_mean: Column,
    fast_stddev: Column,
    slow_mean: Column,
    slow_stddev: Column,
    slow_share: Column,
) -> Column:
    def weighted_log_pdf(weight: Column, mean: Column, stddev: Column) -> Column:
        z_score = (F.col(DURATION) - mean) / stddev
        return F.log(weight / (stddev * math.sqrt(math.tau))) - z_score * z_score / 2

    log_fast = weighted_log_pdf(1 - slow_share, fast_mean, fast_stddev)
    log_slow = weighted_log_pdf(slow_share, slow_mean, slow_stddev)
    return F.greatest(log_fast, log_slow) + F.log1p(F.exp(-F.abs(log_fast - log_slow)))


def _fit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the candidate models, vectorised across devices. Arrays are indexed by component, device and bin."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _DEVICES_PER_FIT):
            devices = batch.slice(offset, _DEVICES_PER_FIT)
            bins = _to_dense_bins(devices["bins"])
            fitted = initial = _m_step(
                bins, np.arange(2 * _BINS_PER_SIDE) >= _BINS_PER_SIDE
            )
            for _ in range(_ITERATIONS):
                fitted = _m_step(bins, _e_step(bins, *fitted))

            columns = {
                "device_id": devices["device_id"],
                "num_rows": devices["num_rows"],
            }
            for candidate, parameters in zip(
                _CANDIDATES, (_m_step(bins, 0.5), initial, fitted)
            ):
                order = np.argsort(parameters[1], axis=0)
                weight, mean, variance = (
                    np.take_along_axis(values, order, axis=0)[..., 0]
                    for values in parameters
                )
                values = (
                    mean[0],
                    np.sqrt(variance[0]),
                    mean[1],
                    np.sqrt(variance[1]),
                    weight[1],
                )
                columns |= {
                    f"{candidate}_{name}": value
                    for name, value in zip(PARAMETERS, values)
                }
            yield pa.RecordBatch.from_pydict(columns)


def _to_dense_bins(sparse_bins: pa.ListArray) -> np.ndarray:
    entries = sparse_bins.flatten()
    device_indices = np.repeat(
        np.arange(len(sparse_bins)), sparse_bins.value_lengths().to_numpy()
    )
    bins = np.zeros((3, len(sparse_bins), 2 * _BINS_PER_SIDE))
    for statistic, name in zip(bins, ("size", "mean", "variance")):
        statistic[device_indices, entries.field("bin").to_numpy()] = entries.field(
            name
        ).to_numpy()
    return bins


def _m_step(
    bins: np.ndarray, slow_responsibility: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each component's weight, mean and variance from the slow component's responsibility for each bin."""
    bin_count, bin_mean, bin_variance = bins
    weights = np.stack(
        [bin_count * (1 - slow_responsibility), bin_count * slow_responsibility]
    )
    # If either component has negligible weight, reset both to the device's single Gaussian.
    weights = np.where(
        weights.sum(axis=2, keepdims=True).min(axis=0) > _MIN_MODE_WEIGHT,
        weights,
        bin_count / 2,
    )
    totals = weights.sum(axis=2, keepdims=True)
    mean = (weights * bin_mean).sum(axis=2, keepdims=True) / totals
    variance = (weights * (bin_variance + (bin_mean - mean) ** 2)).sum(
        axis=2, keepdims=True
    ) / totals
    return totals / totals.sum(axis=0), mean, np.maximum(variance, MIN_STDDEV**2)


def _e_step(
    bins: np.ndarray, weight: np.ndarray, mean: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    _, bin_mean, bin_variance = bins
    log_prob = np.log(weight / np.sqrt(variance)) - (
        bin_variance + (bin_mean - mean) ** 2
    ) / (2 * variance)
    return 0.5 + 0.5 * np.tanh((log_prob[1] - log_prob[0]) / 2)
