"""Parse numbers and flags from loosely typed text. Invalid input yields null and never raises."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnan, least, lit, nanvl, rint, when

from starsift.functions.text import PADDING, trim_whitespace

# Absolute values below this are treated as floating-point error and reported as zero.
ZERO_TOLERANCE = 1e-12

# Round to this many decimals before ranking so floating-point error does not affect the order.
RANK_DECIMALS = 9

# Accepted string values for boolean flags (case-insensitive).
TRUE_WORDS = ("true", "yes", "1")
FALSE_WORDS = ("false", "no", "0")

_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _build_full_match_pattern(pattern: str) -> str:
    return rf"(?i)\A{PADDING}(?:{pattern}){PADDING}\z"


def parse_number(text: Column) -> Column:
    """Parse a finite number or return null. A plain cast would also accept ``5d`` and ``NaN``."""
    # Validate first: a failed cast incurs the cost of an exception, even with try_cast.
    number = when(
        text.rlike(_build_full_match_pattern(_DECIMAL)),
        trim_whitespace(text).cast("double"),
    )
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return nan_to_null(number % math.inf)


def parse_flag(text: Column) -> Column:
    """Return 1.0 for ``TRUE_WORDS``, 0.0 for ``FALSE_WORDS`` and null for anything else."""
    return when(text.rlike(_build_full_match_pattern("|".join(TRUE_WORDS))), 1.0).when(
        text.rlike(_build_full_match_pattern("|".join(FALSE_WORDS))), 0.0
    )


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Use before comparisons, since Spark orders NaN above every number."""
    return nanvl(number, lit(None))


def is_present(number: Column) -> Column:
    """Return true if the number is neither null nor NaN."""
    return number.isNotNull() & ~isnan(number)


def clamp(number: Column, lower: float | None, upper: float | None) -> Column:
    """Clamp a number to the given bounds, preserving nulls. A bound of ``None`` is ignored."""
    return when(number.isNotNull(), least(greatest(number, lit(lower)), lit(upper)))


def snap_to_zero(number: Column) -> Column:
    """Replace a number with zero if its absolute value is below ``ZERO_TOLERANCE``."""
    return when(F.abs(number) < ZERO_TOLERANCE, 0.0).otherwise(number)


def round_for_ranking(number: Column) -> Column:
    """Round a number to ``RANK_DECIMALS`` decimal places for ranking."""
    scale = 10.0**RANK_DECIMALS
    return rint(number * scale) / scale
