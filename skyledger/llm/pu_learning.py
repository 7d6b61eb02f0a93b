"""A linear classifier trained on only positive and unlabelled examples (PU learning).

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The
negative-class risk is estimated as the risk of classifying the unlabelled examples as negative,
minus the contribution of the positives among them. An estimate below zero indicates overfitting, so
the gradient step is reversed.
"""

from dataclasses import dataclass

import numpy as np

from skyledger.llm import ragged

ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.2
_DECAY_PER_POSITIVE = 0.005


@dataclass(frozen=True)
class Examples:
    """A sparse feature matrix of ``ENTRY_DTYPE`` entries, with rows weighted by example ``counts``."""

    entries: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, entries: np.ndarray, bounds: np.ndarray, counts: np.ndarray
    ) -> "Examples":
        return cls(entries, ragged.segment_ids(bounds), counts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's weighted sum. The last weight is the bias."""
        terms = weights[self.entries["feature"]] * self.entries["value"]
        logits = np.bincount(self.rows, terms, len(self.counts)) + weights[-1]
        return np.exp(-np.logaddexp(0, -logits))

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating all examples as negative."""
        scores = self.scores(weights)
        sample_weights = self.counts / self.counts.sum()
        logit_gradient = sample_weights * scores * (1 - scores)
        terms = logit_gradient[self.rows] * self.entries["value"]
        weight_gradient = np.bincount(self.entries["feature"], terms, len(weights) - 1)
        return sample_weights @ scores, np.append(weight_gradient, logit_gradient.sum())


def fit(
    positives: Examples,
    unlabelled: Examples,
    prior: float,
    num_features: int,
    num_confirmed: int,
) -> np.ndarray:
    """Fit ``num_features`` weights and a bias by minimising the non-negative sigmoid risk with Adam.

    ``prior`` is the fraction of positives among the unlabelled examples. L2 regularisation is
    inversely proportional to ``num_confirmed``, the number of confirmed positives.
    """
    weights = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    weight_decay = np.append(
        np.full(num_features, _DECAY_PER_POSITIVE * prior / num_confirmed), 0
    )
    moment1 = np.zeros_like(weights)
    moment2 = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        positive_score, positive_gradient = positives.mean_score(weights)
        unlabelled_score, unlabelled_gradient = unlabelled.mean_score(weights)
        gradient = unlabelled_gradient - prior * positive_gradient
        if unlabelled_score - prior * positive_score < 0:
            gradient = -gradient
        else:
            gradient -= prior * positive_gradient
        gradient += weight_decay * weights

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update
        # Clip the weights at zero: a feature can only be evidence for the positive class.
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights
