"""A linear classifier trained with positive-unlabelled (PU) learning, without negative examples.

Unlabelled data is a mixture of both classes, so the risk on negatives is the unlabelled risk minus
the class prior times the risk on positives. Overfitting drives this estimate below zero, so the
non-negative estimator of Kiryo et al. (2017) clamps it to remove that incentive.

Each example is represented sparsely, as the list of its feature indices.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from quotemart.llm.boosting import sigmoid
from quotemart.llm.words import RaggedArray, concat_ranges, prefix_sums

# An example's weight is multiplied by this factor for each selected feature it contains.
WEIGHT_DECAY_FACTOR = 0.7
# Minimum log-likelihood ratio for a feature to be selected.
MIN_EVIDENCE = 2.0


def fit_classifier(
    positive: RaggedArray, unlabelled: RaggedArray, features: int, prior: float
) -> np.ndarray:
    """Fit the model and return one weight per feature (0 if not selected), then the intercept.

    Underestimating the prior makes unlabelled positives look like false positives, while a slight
    overestimate does little harm. The prior is therefore inflated by the sampling error of the two
    sets of examples.
    """
    prior *= 1 + np.sqrt(
        1 / len(positive.sizes) + 1 / max(prior * len(unlabelled.sizes), 1)
    )
    selected = select_features(positive, unlabelled)
    samples = (
        examples.positions_in(pd.Index(selected)) for examples in (positive, unlabelled)
    )
    weights = np.zeros(features + 1)
    weights[np.append(selected, features)] = minimise_risk(
        *samples, len(selected), prior
    )
    return weights


def select_features(positive: RaggedArray, unlabelled: RaggedArray) -> np.ndarray:
    """Greedily select the features most over-represented among the positives not yet explained.

    This excludes features that merely co-occur with stronger ones, which regularising the weights
    does not achieve as reliably.
    """
    features = np.unique(positive.values)
    pos_totals, unl_totals = (
        _FeatureWeightTotals(examples, features) for examples in (positive, unlabelled)
    )
    selected = []
    is_candidate = np.ones(len(features), bool)
    while len(selected) < len(features):
        expected = (
            (unl_totals.counts + 1)
            * pos_totals.weights.sum()
            / unl_totals.weights.sum()
        )
        observed = np.maximum(pos_totals.counts, expected)
        evidence = is_candidate * (
            observed * np.log(observed / expected) - observed + expected
        )
        best = evidence.argmax()
        if not evidence[best] >= MIN_EVIDENCE:
            break
        selected.append(features[best])
        is_candidate[best] = False
        pos_totals.fade(best)
        unl_totals.fade(best)
    return np.array(selected, np.intp)


class _FeatureWeightTotals:
    """Total example weight per feature. Decay updates are linear in the affected examples' size."""

    def __init__(self, examples: RaggedArray, features: np.ndarray):
        self._examples = examples = examples.positions_in(pd.Index(features))
        self._sizes = examples.sizes
        counts = np.bincount(examples.values, minlength=len(features))
        self._holders = RaggedArray(
            examples.rows()[np.argsort(examples.values)], prefix_sums(counts)
        )
        self.counts, self.weights = counts.astype(float), np.ones(len(self._sizes))

    def fade(self, feature_index: int) -> None:
        rows = self._holders.of(feature_index)
        row_features = self._examples.values[
            concat_ranges(self._examples.bounds[rows], self._sizes[rows])
        ]
        decrements = np.repeat(
            self.weights[rows] * (1 - WEIGHT_DECAY_FACTOR), self._sizes[rows]
        )
        np.subtract.at(self.counts, row_features, decrements)
        self.weights[rows] *= WEIGHT_DECAY_FACTOR


def scores(examples: RaggedArray, weights: np.ndarray) -> np.ndarray:
    """Score each example from 0 to 1, given one weight per feature followed by the intercept."""
    margins = np.bincount(
        examples.rows(), weights[examples.values], len(examples.sizes)
    )
    return sigmoid(margins + weights[-1])


def non_negative_risk(
    positive: RaggedArray, unlabelled: RaggedArray, prior: float, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the estimated error rate under the sigmoid loss, and its gradient."""
    positive_mean, positive_grad = _mean_score(positive, weights)
    unlabelled_mean, unlabelled_grad = _mean_score(unlabelled, weights)
    risk = prior * (1 - positive_mean)
    gradient = -prior * positive_grad
    if (negative_risk := unlabelled_mean - prior * positive_mean) >= 0:
        return risk + negative_risk, gradient + unlabelled_grad - prior * positive_grad
    return risk, gradient


def minimise_risk(
    positive: RaggedArray,
    unlabelled: RaggedArray,
    features: int,
    prior: float,
    steps: int = 300,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Minimise the non-negative risk with Adam.

    Weights are constrained so that features can only raise a score, and an example with no
    features is classified as negative.
    """
    weights = np.append(np.zeros(features), -1.0)
    first_moment = second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        _, gradient = non_negative_risk(positive, unlabelled, prior, weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= learning_rate * direction
        weights[:-1], weights[-1] = np.maximum(weights[:-1], 0), min(weights[-1], -1)
    return weights


def _mean_score(examples: RaggedArray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    predictions = scores(examples, weights)
    margin_grads = predictions * (1 - predictions) / len(predictions)
    feature_grads = np.bincount(
        examples.values, margin_grads[examples.rows()], len(weights) - 1
    )
    return predictions.mean(), np.append(feature_grads, margin_grads.sum())
