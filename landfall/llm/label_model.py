"""Estimate labelling function accuracies from their agreement, without ground truth (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from landfall.llm.labellers import ABSTAIN, BAD, GOOD

# Pseudocounts of correct and incorrect votes. They keep accuracies away from 0 and 1, and above chance when
# there are few votes.
_PRIOR_RIGHT, _PRIOR_WRONG = 2.0, 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LabelModel:
    """A label model that treats votes as conditionally independent given the true label, ignoring abstentions.

    Attributes:
        good_share: The prior probability that a text is good.
        accuracy_on_good: For each labelling function, the probability that its vote on a good text is correct.
        accuracy_on_bad: For each labelling function, the probability that its vote on a bad text is correct.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        max_iter: int = 500,
        tolerance: float = 1e-8,
    ) -> LabelModel:
        """Fit by expectation-maximisation, given the distinct vote patterns and the number of texts with each."""
        # Each BAD vote halves the initial estimate, which also breaks the symmetry between the two classes.
        p_good = 0.5 ** (patterns == BAD).sum(axis=1)
        for _ in range(max_iter):
            model = cls._most_likely(patterns, counts * p_good, counts * (1 - p_good))
            prev_p_good = p_good
            p_good = model.posterior(patterns)
            if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
                break
        return model

    @classmethod
    def _most_likely(
        cls, patterns: np.ndarray, good_counts: np.ndarray, bad_counts: np.ndarray
    ) -> LabelModel:
        def smoothed_rate(successes: np.ndarray, total: np.ndarray) -> np.ndarray:
            return (successes + _PRIOR_RIGHT) / (total + _PRIOR_RIGHT + _PRIOR_WRONG)

        return cls(
            float(
                smoothed_rate(good_counts.sum(), good_counts.sum() + bad_counts.sum())
            ),
            smoothed_rate(
                good_counts @ (patterns == GOOD), good_counts @ (patterns != ABSTAIN)
            ),
            smoothed_rate(
                bad_counts @ (patterns == BAD), bad_counts @ (patterns != ABSTAIN)
            ),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            + (votes == BAD) @ bad_vote_weights
        )
