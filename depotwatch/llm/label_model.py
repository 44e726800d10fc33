"""Weak supervision: learn from labelers of unknown reliability without ground-truth labels.

Expectation-maximisation alternates between estimating the true labels from the votes and refitting both the labelers'
reliabilities and a logistic classifier to that estimate. See Raykar et al., "Learning From Crowds", 2010.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Priors: the fraction of positive examples, and the weight of the initial reliability as a pseudo-count of votes.
_BASE_RATE = 0.3
_PRIOR_VOTES = 50
_RIDGE = 0.1
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """Each labeler's accuracy when it does not abstain, and the classifier's feature weights."""

    reliabilities: Mapping[str, float]
    feature_weights: tuple[float, ...]

    def probability(self, votes: Column, features: Column) -> Column:
        """Return the probability that an example is positive, given its votes and features."""
        vote_weights = _double_array_literal(
            _logit(np.array(list(self.reliabilities.values()))).tolist()
        )
        feature_weights = _double_array_literal(self.feature_weights)
        terms = F.concat(
            F.zip_with(votes, vote_weights, lambda vote, weight: vote * weight),
            F.transform(features, lambda feature: feature_weights[feature]),
        )
        log_odds = F.aggregate(
            terms, F.lit(float(_logit(_BASE_RATE))), lambda acc, term: acc + term
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    examples: DataFrame,
    reliability_bounds: Mapping[str, tuple[float, float]],
    n_features: int,
) -> LabelModel:
    """Fit a model to all ``examples``, clipping each labeler's reliability to its bounds.

    Votes alone cannot determine which of two labelers is correct if they always disagree; ``reliability_bounds``
    resolves that ambiguity.

    ``votes`` holds 1, -1 or 0 (abstain) per labeler, and ``features`` a fixed number of distinct indexes below
    ``n_features``. Spark groups the examples by both columns and counts them. The fit needs only those counts, one per
    distinct combination regardless of corpus size. With no examples, each reliability is the midpoint of its bounds.
    """
    labeled_examples = examples.filter(F.exists("votes", lambda vote: vote != 0))
    grouped_counts = sorted(
        labeled_examples.groupBy("votes", "features").count().collect()
    )
    lower, upper = np.array(list(reliability_bounds.values())).T
    reliabilities = priors = (lower + upper) / 2
    weights = np.zeros(n_features)
    if grouped_counts:
        votes, features, counts = map(np.array, zip(*grouped_counts, strict=True))
        sample_weights = counts / counts.sum()
        # Use the inverse of a bound on the loss curvature so that gradient steps never overshoot.
        step_size = 1 / (_RIDGE + features.shape[1] / 4)
        for _ in range(_MAX_ITERATIONS):
            previous_params = np.concatenate([reliabilities, weights])
            log_odds = _logit(_BASE_RATE) + weights[features].sum(axis=1)
            posterior = _sigmoid(log_odds + votes @ _logit(reliabilities))

            expected_correct = (counts * posterior) @ (votes > 0) + (
                counts * (1 - posterior)
            ) @ (votes < 0)
            reliabilities = np.clip(
                (expected_correct + _PRIOR_VOTES * priors)
                / (counts @ (votes != 0) + _PRIOR_VOTES),
                lower,
                upper,
            )
            residuals = np.repeat(
                sample_weights * (posterior - _sigmoid(log_odds)), features.shape[1]
            )
            weights = weights + step_size * (
                np.bincount(features.ravel(), residuals, n_features) - _RIDGE * weights
            )
            if (
                np.abs(np.concatenate([reliabilities, weights]) - previous_params).max()
                < _TOLERANCE
            ):
                break
    return LabelModel(
        dict(zip(reliability_bounds, reliabilities.tolist(), strict=True)),
        tuple(weights.tolist()),
    )


def _double_array_literal(values) -> Column:
    return F.lit(list(values)).cast("array<double>")


def _logit(probability):
    return np.log(probability / (1 - probability))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
