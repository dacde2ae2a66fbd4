"""Exact quantiles and moments of many columns, without sorting or shuffling their values.

Spark's ``percentile`` buffers every distinct value of a group. This module instead builds a coarse
histogram in one scan, which is enough for the moments and for the quantiles of binary columns. For
other quantiles it identifies the bucket containing the target rank. Further scans refine only that
bucket, reading only its column, until one value remains: one scan for thousands of rows and about
three for a trillion. Only histograms of bounded size are shuffled and collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
)

from starsift.functions.sql_text import typed_array, number_literal
from starsift.plans.sizing import collect_bounded, create_local_df

# Bucket budget for one refinement scan, divided evenly among the ranges being refined.
BUCKETS_PER_SCAN = 100_000

_MAX_COARSE_CELLS = 5_000_000
_ZONES_PER_RANGE = 4

# Round each value to four significant bits using order-preserving arithmetic.
# Very small and very large magnitudes are collapsed, so there are fewer than 2,000 buckets.
_ON_GRID = "((value + 1024D) - 1024D)"
_SCALED = f"({_ON_GRID} * {2**49 + 1}D)"
_COARSE_BUCKET = (
    f"IF(abs(value) > 1e18, sign(value) * 2e18, {_SCALED} - ({_SCALED} - {_ON_GRID}))"
)

_EXTENT = ("count(*) AS n", "min(value) AS low", "max(value) AS high")
_MOMENTS = ("avg(value) AS mean", "var_pop(value) AS variance")


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics for a column. With no non-null values, all but the counts are ``None``.

    ``variance`` is the population variance, and ``quantiles`` are linearly interpolated at
    position ``probability * (n_values - 1)``.
    """

    n_rows: int
    n_values: int
    quantiles: Sequence[float | None]
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    variance: float | None = None


class _ValueRange(NamedTuple):
    """The inclusive range ``[first, last]`` of one column and subset, with its value count."""

    subset_no: int
    value_no: int
    first: float
    last: float
    size: int


def summarize(
    df: DataFrame,
    value_exprs: Sequence[str],
    probabilities: Sequence[float] = (),
    relative_error: float = 0.0,
) -> list[ColumnSummary]:
    """Compute summary statistics for SQL expressions that evaluate to finite doubles or null.

    With a nonzero ``relative_error``, each quantile is within ``relative_error * n_values`` ranks
    of its exact position, and the number of scans no longer grows with the table size.
    """
    return summarize_subsets(
        df, value_exprs, probabilities, [], ["true"], relative_error
    )[0]


def summarize_subsets(
    df: DataFrame,
    value_exprs: Sequence[str],
    probabilities: Sequence[float | Fraction],
    group_cols: Sequence[str],
    subset_filters: Sequence[str],
    relative_error: float = 0.0,
    buckets_per_scan: int = BUCKETS_PER_SCAN,
) -> list[list[ColumnSummary]]:
    """Like ``summarize``, but for several possibly overlapping subsets, using shared scans.

    ``subset_filters`` are SQL predicates on ``group_cols``, which must have low cardinality, such
    as a label or fold.
    """
    cells = dict(_count_coarse_cells(df, value_exprs, group_cols, subset_filters))
    exact_probabilities = [Fraction(str(p)) for p in probabilities]
    searches = {
        series_key: _QuantileSearch(
            series_key, _Histogram(series_cells), exact_probabilities, relative_error
        )
        for series_key, series_cells in cells.items()
    }
    while ranges := sorted(
        {r for search in searches.values() for r in search.open_ranges()}
    ):
        refined = _split_ranges(
            df,
            value_exprs,
            subset_filters,
            ranges,
            max(buckets_per_scan // len(ranges), 2),
        )
        for search in searches.values():
            search.narrow(refined)

    def build_summary(*series_key: int) -> ColumnSummary:
        n_rows = int(cells[series_key]["n"].sum()) if series_key in cells else 0
        if not n_rows or not searches[series_key].n_values:
            return ColumnSummary(n_rows, 0, [None] * len(probabilities))
        search = searches[series_key]
        return ColumnSummary(
            n_rows,
            search.n_values,
            search.quantiles(),
            *_merge_moments(cells[series_key]),
        )

    return [
        [build_summary(s, v) for v in range(len(value_exprs))]
        for s in range(len(subset_filters))
    ]


def _adjacent_ranks(position: Fraction) -> tuple[int, int]:
    return math.floor(position), math.ceil(position)


class _Histogram:
    """Aggregated cells merged into buckets in ascending value order, excluding nulls."""

    def __init__(self, cells: np.ndarray) -> None:
        cells = cells[~np.isnan(cells["low"])]
        _, starts = np.unique(cells["bucket"], return_index=True)
        self._sizes = np.add.reduceat(cells["n"], starts)
        self._lows = np.minimum.reduceat(cells["low"], starts)
        self._highs = np.maximum.reduceat(cells["high"], starts)
        self._first_ranks = self._sizes.cumsum() - self._sizes
        self.size = int(self._sizes.sum())

    def locate(self, series_key: tuple[int, int], rank: int) -> tuple[_ValueRange, int]:
        """Return the bucket containing a zero-based rank, and the rank within that bucket."""
        idx = self._first_ranks.searchsorted(rank, "right") - 1
        value_range = _ValueRange(
            *series_key,
            self._lows.item(idx),
            self._highs.item(idx),
            self._sizes.item(idx),
        )
        return value_range, rank - self._first_ranks.item(idx)


class _QuantileSearch:
    """Tracks the value range containing each target rank for one (subset, column) series."""

    def __init__(
        self,
        series_key: tuple[int, int],
        histogram: _Histogram,
        probabilities: Sequence[Fraction],
        relative_error: float,
    ) -> None:
        self.n_values = histogram.size
        self._series, self._slack = series_key, relative_error * self.n_values
        self._positions = [
            p * (self.n_values - 1) for p in probabilities if self.n_values
        ]
        ranks = {
            rank for position in self._positions for rank in _adjacent_ranks(position)
        }
        self._places = {rank: histogram.locate(series_key, rank) for rank in ranks}

    def open_ranges(self) -> list[_ValueRange]:
        """Return the ranges that still need refinement."""
        ranges = (r for r, _ in self._places.values())
        return [r for r in ranges if r.first < r.last and r.size > self._slack]

    def narrow(self, refined: Mapping[_ValueRange, _Histogram]) -> None:
        """Narrow each refined range to the bucket containing its target rank."""
        for rank, (value_range, local_rank) in self._places.items():
            if value_range in refined:
                self._places[rank] = refined[value_range].locate(
                    self._series, local_rank
                )

    def quantiles(self) -> list[float]:
        """Return the quantiles once refinement is done. Approximate ones are not interpolated."""
        results = []
        for position in self._positions:
            lower, upper = (
                Fraction(self._places[rank][0].first)
                for rank in _adjacent_ranks(position)
            )
            offset = 0 if self._slack else (upper - lower) * (position % 1)
            results.append(float(lower + offset))
        return results


def _merge_moments(cells: np.ndarray) -> tuple[float, float, float, float]:
    """Merge per-cell statistics into the overall min, max, mean and variance."""
    cells = cells[~np.isnan(cells["low"])]
    low = float(cells["low"].min())
    high = float(cells["high"].max())
    if low == high:
        return low, high, low, 0.0
    mean = np.average(cells["mean"], weights=cells["n"])
    variance = np.average(
        cells["variance"] + (cells["mean"] - mean) ** 2, weights=cells["n"]
    )
    return low, high, float(mean), float(variance)


def _fetch_cells(
    histogram_df: DataFrame, key_cols: Sequence[str], max_cells: int
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Collect the histogram and yield each key with its cells, sorted by value."""
    pdf = (
        collect_bounded(histogram_df, max_cells, "histogram cells")
        .to_pandas()
        .sort_values(["low", "n"])
    )
    cells = np.asarray(pdf.to_records(index=False))
    for row_indices in pdf.groupby(list(key_cols)).indices.values():
        yield cells[list(key_cols)][row_indices[0]].item(), cells[row_indices]


def _count_coarse_cells(
    df: DataFrame,
    value_exprs: Sequence[str],
    group_cols: Sequence[str],
    subset_filters: Sequence[str],
) -> Iterator[tuple[tuple, np.ndarray]]:
    histogram_df = (
        df.select(
            *group_cols,
            posexplode(typed_array(value_exprs, "DOUBLE")).alias("value_no", "value"),
        )
        .groupBy(*group_cols, "value_no", expr(_COARSE_BUCKET).alias("bucket"))
        .agg(*map(expr, (*_EXTENT, *_MOMENTS)))
        .select(
            "*",
            posexplode(typed_array(subset_filters, "BOOLEAN")).alias(
                "subset_no", "is_member"
            ),
        )
        .where("is_member")
    )
    return _fetch_cells(histogram_df, ["subset_no", "value_no"], _MAX_COARSE_CELLS)


def _assign_zone(
    col_name: str, ranges_by_column: Sequence[Sequence[_ValueRange]]
) -> Column:
    """Bin a value into an equal-width zone, used as a join key to match only nearby ranges.

    Zones are non-decreasing in the value. Values are halved so that differences cannot overflow.
    """
    zone_counts = [_ZONES_PER_RANGE * len(ranges) for ranges in ranges_by_column]
    lows = [min(r.first for r in ranges) / 2 for ranges in ranges_by_column]
    highs = [max(r.last for r in ranges) / 2 for ranges in ranges_by_column]
    widths = [
        (high - low) / n_zones or 1.0
        for low, high, n_zones in zip(lows, highs, zone_counts)
    ]
    low, width, n_zones = (
        get(typed_array(map(number_literal, numbers), "DOUBLE"), "at")
        for numbers in (lows, widths, zone_counts)
    )
    return least(
        greatest((col(col_name) / 2 - low) / width, lit(-1)), n_zones + 1
    ).cast("int")


def _split_ranges(
    df: DataFrame,
    value_exprs: Sequence[str],
    subset_filters: Sequence[str],
    ranges: Sequence[_ValueRange],
    n_buckets: int,
) -> dict[_ValueRange, _Histogram]:
    """Build an equal-width histogram per range, or exact value counts if it has few values."""
    col_indices = sorted({r.value_no for r in ranges})
    ranges_by_column = [[r for r in ranges if r.value_no == idx] for idx in col_indices]
    # Small enough to broadcast: at most two ranges per requested quantile.
    ranges_df = create_local_df(
        df.sparkSession,
        (
            r._asdict()
            | {"range_no": idx, "at": col_indices.index(r.value_no), "parts": n_buckets}
            for idx, r in enumerate(ranges)
        ),
        "range_no int, at int, subset_no int, first double, last double, size bigint, parts int",
    ).withColumn(
        "zone",
        explode(
            sequence(
                _assign_zone("first", ranges_by_column),
                _assign_zone("last", ranges_by_column),
            )
        ),
    )
    # Each endpoint gets its own bucket, which guarantees that every scan shrinks the range.
    bucket_expr = """CASE WHEN size <= parts THEN value WHEN value = first THEN -1
        WHEN value = last THEN parts + 1
        ELSE nanvl(rint((value - first) / (last - first) * parts), 0) END"""
    histogram_df = (
        df.select(
            typed_array(subset_filters, "BOOLEAN").alias("memberships"),
            posexplode(
                typed_array((value_exprs[idx] for idx in col_indices), "DOUBLE")
            ).alias("at", "value"),
        )
        .withColumn("zone", _assign_zone("value", ranges_by_column))
        .join(broadcast(ranges_df), ["at", "zone"])
        .where("value >= first AND value <= last AND memberships[subset_no]")
        .groupBy("range_no", expr(bucket_expr).alias("bucket"))
        .agg(*map(expr, _EXTENT))
    )
    cells = _fetch_cells(histogram_df, ["range_no"], len(ranges) * (n_buckets + 3))
    return {ranges[idx]: _Histogram(range_cells) for (idx,), range_cells in cells}
