import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from estatelake.llm.calibration import Calibration, calibrate

EXAMPLES = st.lists(
    st.tuples(st.integers(-3, 9), st.integers(0, 1)), min_size=1, max_size=30
)


@given(EXAMPLES, st.integers(1, 20))
def test_margin_minimizes_weighted_error_among_positive_margins(
    examples, negative_weight
):
    raw_scores, labels = map(np.array, zip(*examples))
    class_sizes = np.bincount(labels, minlength=2) * [negative_weight, 1]

    def compute_weighted_error(margin):
        misclassified = (
            label for raw_score, label in examples if (raw_score >= margin) != label
        )
        return sum(1 if label else negative_weight for label in misclassified)

    fitted = calibrate(raw_scores.astype(float), labels, class_sizes)
    assert compute_weighted_error(fitted.margin) == min(
        map(compute_weighted_error, np.arange(0.5, 11))
    )
    assert fitted == calibrate(
        raw_scores[::-1].astype(float), labels[::-1], class_sizes
    )
    assert fitted.scores(np.zeros(1)) < 0.5


def test_recovers_true_calibration_parameters():
    rng = np.random.default_rng(0)
    expected = Calibration(margin=0.3, scale=0.05)
    raw_scores = rng.uniform(-0.2, 0.8, 20_000)
    labels = (rng.random(len(raw_scores)) < expected.scores(raw_scores)).astype(int)
    fitted = calibrate(raw_scores, labels, np.bincount(labels))
    assert tuple(fitted) == pytest.approx(tuple(expected), rel=0.15)


def test_margin_is_robust_to_outliers():
    raw_scores = np.array([-1, 0.1, 0.3, 5, 900])
    labels = np.array([0, 0, 1, 1, 1])
    assert calibrate(raw_scores, labels, np.bincount(labels)).margin == pytest.approx(
        0.2
    )
