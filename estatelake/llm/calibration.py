"""Calibrate a classifier's raw decision scores on held-out examples."""

from typing import NamedTuple

import numpy as np

SCALES = np.geomspace(1e-6, 1e2, 161)


class Calibration(NamedTuple):
    """A logistic curve that maps raw decision scores to calibrated scores."""

    # Decision threshold: the raw score that maps to 0.5. It is above 0, so an example with no
    # evidence is classified as negative.
    margin: float = 1.0
    # The increase in raw score that multiplies the calibrated odds by e.
    scale: float = 1.0

    def scores(self, raw_scores: np.ndarray) -> np.ndarray:
        """Map raw scores to calibrated scores between 0 and 1."""
        return np.exp(-np.logaddexp(0, (self.margin - raw_scores) / self.scale))


def calibrate(
    raw_scores: np.ndarray, labels: np.ndarray, class_sizes: np.ndarray
) -> Calibration:
    """Fit the calibration curve to a sample with 0/1 `labels`, reweighted to `class_sizes`.

    Raw scores have a long tail that would skew a logistic regression's midpoint. The margin is
    instead the midpoint of the lowest gap between scores that minimizes weighted error, and only
    the scale is fitted by maximum likelihood. Platt's label smoothing keeps the scale above 0 when
    the classes are separable.
    """
    order = np.lexsort([labels, raw_scores])
    raw_scores, labels = raw_scores[order], labels[order]
    sample_counts = np.bincount(labels, minlength=2)
    weights = (class_sizes / np.maximum(sample_counts, 1))[labels]

    unique_scores = np.unique(np.append(raw_scores[raw_scores > 0], 0))
    margins = np.append(
        (unique_scores[:-1] + unique_scores[1:]) / 2,
        2 * unique_scores[-1] or Calibration().margin,
    )
    # Raising the threshold past an example adds an error if its label is 1, and removes one if 0.
    errors = np.append(0, np.cumsum(np.where(labels, weights, -weights)))
    margin = margins[np.argmin(errors[raw_scores.searchsorted(margins)].round(6))]

    smoothed_labels = np.where(
        labels,
        (sample_counts[1] + 1) / (sample_counts[1] + 2),
        1 / (sample_counts[0] + 2),
    )

    def log_loss(scale: float) -> float:
        log_odds = (raw_scores - margin) / scale
        return weights @ (np.logaddexp(0, log_odds) - smoothed_labels * log_odds)

    return Calibration(float(margin), float(min(SCALES, key=log_loss)))
