"""Column expressions that convert ratings to labels and model outputs to predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, get, greatest, lit, log1p, when

from starsift.functions.numbers import nan_to_null

# Inclusive lower bounds on the probability of class 1.
POSITIVE_THRESHOLD = 0.5
STRONG_THRESHOLD = 0.65
BORDERLINE_THRESHOLD = 0.45

# Display names of the labels 0 and 1.
CLASS_NAMES = ("Not High-Rated", "High-Rated")


def threshold_label(rating: Column, threshold: float) -> Column:
    """Return 1 if the rating is at or above the threshold, or 0 if it is lower or missing."""
    return when(nan_to_null(rating) >= threshold, 1).otherwise(0)


def class_name(label: Column) -> Column:
    """Return the display name of a 0/1 label."""
    return get(lit(list(CLASS_NAMES)), label)


def predicted_class(probability: Column) -> Column:
    """Return the predicted class (0 or 1), or null if the probability is missing."""
    return (nan_to_null(probability) >= POSITIVE_THRESHOLD).cast("int")


def confidence_band(probability: Column) -> Column:
    """Bucket a probability as ``strong``, ``borderline`` or ``unlikely``, or null if missing."""
    cleaned_probability = nan_to_null(probability)
    return (
        when(cleaned_probability >= STRONG_THRESHOLD, "strong")
        .when(cleaned_probability >= BORDERLINE_THRESHOLD, "borderline")
        .when(cleaned_probability.isNotNull(), "unlikely")
    )


def cross_entropy(log_odds: Column, label: Column) -> Column:
    """Compute per-row log loss in a form that is numerically stable for extreme log-odds."""
    return (
        greatest(log_odds, lit(0.0)) - log_odds * label + log1p(exp(-F.abs(log_odds)))
    )
