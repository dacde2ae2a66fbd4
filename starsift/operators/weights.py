"""Sample weights that correct for class imbalance."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from starsift.schema import LABEL

ClassWeights = tuple[float, float]


class ClassCounts(NamedTuple):
    """Training row counts for labels 0 and 1."""

    negative: int
    positive: int

    @property
    def rows(self) -> int:
        """Total row count across both classes."""
        return self.negative + self.positive

    @property
    def balanced_weights(self) -> ClassWeights:
        """Weights that give each class a total weight of half the row count."""
        return self.rows / (2 * max(self.negative, 1)), self.rows / (
            2 * max(self.positive, 1)
        )

    @property
    def boosting_weights(self) -> ClassWeights:
        """Weights that keep class 0 at 1.0 and scale class 1 to the same total weight."""
        return 1.0, self.negative / max(self.positive, 1)


def count_classes(df: DataFrame) -> ClassCounts:
    """Count both labels in one scan."""
    label = col(LABEL)
    return ClassCounts(*df.agg(count_if(label == 0), count_if(label == 1)).first())


def class_weight_column(weights: ClassWeights) -> Column:
    """Return a column containing each row's class weight."""
    return when(col(LABEL) == 1, weights[1]).otherwise(weights[0])
