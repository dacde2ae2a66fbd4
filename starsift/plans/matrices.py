"""Process array columns as NumPy matrices on executors, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Convert a batch of equal-length arrays to matrix rows. Null elements become NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_matrix(matrix: np.ndarray) -> dict[str, np.ndarray]:
    """Compress a matrix losslessly by bit-packing columns with at most two distinct values."""
    col_min = matrix.min(axis=0)
    col_max = matrix.max(axis=0)
    is_max = matrix == col_max
    is_non_binary = ~(is_max | (matrix == col_min)).all(axis=0)
    return {
        "low": col_min,
        "high": col_max,
        "is_high": np.packbits(is_max, axis=1),
        "is_varied": is_non_binary,
        "varied": matrix[:, is_non_binary],
    }


def unpack_matrix(packed: Mapping[str, np.ndarray]) -> np.ndarray:
    """Reconstruct a matrix compressed by ``pack_matrix``."""
    is_max = np.unpackbits(packed["is_high"], 1, len(packed["high"])).view(bool)
    matrix = np.where(is_max, packed["high"], packed["low"])
    matrix[:, packed["is_varied"]] = packed["varied"]
    return matrix


def map_matrix(
    func: Callable[[np.ndarray], np.ndarray], array_col: Column | str
) -> Column:
    """Apply a matrix function to an array column. ``func`` must process rows independently."""

    @arrow_udf("array<double>")
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return from_matrix(func(to_matrix(batch)).astype(np.float64, copy=False))

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and run it twice.
    return apply_to_batch.asNondeterministic()(array_col)
