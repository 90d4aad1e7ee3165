"""Weak supervision: estimate labeling function accuracies from their votes, then train a classifier.

The label model follows Dawid and Skene (1979), with one accuracy per labeling function and abstentions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterbook.llm.logistic import sigmoid

NUM_HASH_FEATURES = 2**16

# Each labeling function's accuracy is smoothed with this many pseudo-votes at the prior accuracy,
# then clipped between chance level and the upper bound.
_PRIOR_VOTES = 20
_PRIOR_ACCURACY = 0.85
_ACCURACY_BOUNDS = (0.5, 0.99)

_EM_STEPS = 200
_GRADIENT_STEPS = 100
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class LabelModel:
    """Each labeling function's accuracy when it does not abstain, and the positive class prior."""

    accuracies: np.ndarray
    prior: float

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds for each row of votes (1 positive, -1 negative, 0 abstain)."""
        return np.log(self.prior / (1 - self.prior)) + votes @ np.log(
            self.accuracies / (1 - self.accuracies)
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray, prior: float) -> LabelModel:
    """Fit the label model by expectation-maximization over distinct rows of ``votes``, weighted by ``counts``."""
    model = LabelModel(np.full(votes.shape[1], _PRIOR_ACCURACY), prior)
    for _ in range(_EM_STEPS):
        positive_probs = sigmoid(model.log_odds(votes))[:, None]
        expected_correct = counts @ (
            (votes > 0) * positive_probs + (votes < 0) * (1 - positive_probs)
        )
        accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        model = LabelModel(np.clip(accuracies, *_ACCURACY_BOUNDS), prior)
    return model


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on the label model's log-odds and on hashed features of a span."""

    label_model: LabelModel
    weights: np.ndarray

    def probabilities(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes and hashed feature indices."""
        return sigmoid(
            self.label_model.log_odds(votes) + self.weights[features].sum(axis=1)
        )


def fit_span_classifier(
    label_model: LabelModel, votes: np.ndarray, features: np.ndarray
) -> SpanClassifier:
    """Train the classifier on the label model's pseudo-labels, weighted by confidence.

    Feature weights are learned from high-confidence examples and resolve cases where labeling functions disagree.
    """
    positive_probs = sigmoid(label_model.log_odds(votes))
    targets = positive_probs > 0.5
    confidence = np.abs(2 * positive_probs - 1) * votes.any(axis=1)
    feature_indices = features.ravel()
    features_per_span = features.shape[1]
    step_sizes = 1 / (
        np.bincount(
            feature_indices, np.repeat(confidence, features_per_span), NUM_HASH_FEATURES
        )
        * features_per_span
        / 4
        + _L2_PENALTY
    )
    classifier = SpanClassifier(label_model, np.zeros(NUM_HASH_FEATURES))
    for _ in range(_GRADIENT_STEPS):
        errors = confidence * (classifier.probabilities(votes, features) - targets)
        gradient = (
            np.bincount(
                feature_indices, np.repeat(errors, features_per_span), NUM_HASH_FEATURES
            )
            + _L2_PENALTY * classifier.weights
        )
        classifier = SpanClassifier(
            label_model, classifier.weights - step_sizes * gradient
        )
    return classifier
