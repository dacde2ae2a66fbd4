"""Tests for the training rows cached between passes by the logistic model and neural network."""

import numpy as np
import pytest

from starsift.config import DEFAULTS, apply_overrides
from starsift.plans.matrices import pack_matrix, unpack_matrix

FAST_TRAINING_CONFIG = apply_overrides(
    DEFAULTS, {"network": {"epochs": 1}, "logistic_iterations": 1}
)


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
@pytest.mark.parametrize("n_rows", [1, 2, 99])
def test_pack_matrix_round_trip_is_lossless(dtype, n_rows):
    rng = np.random.default_rng(0)
    column_levels = [
        [1],
        [0, 1, 2],
        [0, np.nan],
        [0, np.inf],
        rng.random(50),
        *rng.random((9, 2)),
    ]
    matrix = np.column_stack(
        [rng.choice(levels, n_rows) for levels in column_levels]
    ).astype(dtype)
    np.testing.assert_array_equal(
        unpack_matrix(pack_matrix(matrix)), matrix, strict=True
    )
