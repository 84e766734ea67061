"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator."""

import math
from typing import NamedTuple

import numpy as np

_NUM_ITERATIONS = 200
_LEARNING_RATE = 0.1
_L1_PENALTY = 2e-5


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]


def predict_probabilities(features: SparseMatrix, weights: np.ndarray) -> np.ndarray:
    """Return a score between 0 and 1 for each row. The last weight is the intercept."""
    logits = (
        np.bincount(
            features.rows,
            features.values * weights[features.columns],
            features.shape[0],
        )
        + weights[-1]
    )
    return (1 + np.tanh(logits / 2)) / 2


def fit(features: SparseMatrix, is_positive: np.ndarray, prior: float) -> np.ndarray:
    """Fit weights that minimise ``prior * R_p+ + max(0, R_u- - prior * R_p-)``. Only the intercept may be negative.

    R_p+ is the mean loss of the positive examples against a positive label; R_p- and R_u- are the mean losses of the
    positive and unlabelled examples against a negative label. Two classifiers are trained and averaged: logistic loss
    gives fewer false negatives and sigmoid loss fewer false positives. The second is warm-started from the first,
    because from a cold start it would converge to predicting everything as negative.
    """
    weights = np.append(np.zeros(features.shape[1]), math.log(prior / (1 - prior)))
    if is_positive.all() or not is_positive.any():
        return weights
    positive_risk_weights = prior * is_positive / is_positive.sum()
    negative_risk_weights = ~is_positive / (~is_positive).sum() - positive_risk_weights

    classifiers = []
    for loss_fn in (_logistic_loss, _sigmoid_loss):
        first_moment = second_moment = np.zeros_like(weights)
        for step in range(1, _NUM_ITERATIONS + 1):
            negative_losses, positive_grads, negative_grads = loss_fn(
                predict_probabilities(features, weights)
            )
            logit_grads = negative_risk_weights * negative_grads
            logit_grads = (
                logit_grads + positive_risk_weights * positive_grads
                if (negative_risk_weights * negative_losses).sum() >= 0
                else -logit_grads
            )
            weight_grads = np.bincount(
                features.columns,
                features.values * logit_grads[features.rows],
                features.shape[1],
            )
            gradient = np.append(weight_grads + _L1_PENALTY, logit_grads.sum())
            # Adam update, with the learning rate decaying linearly to zero.
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            weights -= _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction
            weights[:-1] = np.maximum(weights[:-1], 0)
        classifiers.append(weights.copy())
    return np.mean(classifiers, axis=0)


def _logistic_loss(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each example's negative-label loss and its logit gradients for the positive and negative labels."""
    return -np.log(np.maximum(1 - scores, 1e-15)), scores - 1, scores


def _sigmoid_loss(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    logit_grads = scores * (1 - scores)
    return scores, -logit_grads, logit_grads
