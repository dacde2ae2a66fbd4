"""Exact-size random samples, splits and folds, independent of partitioning and row order.

Rows are ordered by a seeded hash of their unique key. To avoid a global sort, a histogram of the
hashes locates the boundary rows between splits. Each row is then assigned to a split by comparing
it with those boundaries.
"""

from __future__ import annotations

import bisect
import math
import operator
from collections import defaultdict
from collections.abc import Collection, Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from starsift.config import SplitSettings
from starsift.functions.sql_text import without_whole_stage_codegen
from starsift.plans.ordering import with_row_number
from starsift.plans.sizing import collect_bounded
from starsift.schema import FOLD, LABEL, SPLIT

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

MAX_SORTED_ROWS = 1_000_000

_BITS_PER_PASS = 10
_MAX_STRATA = 100

StratumSizes = Mapping[Hashable, int]


class SplitAssignment(NamedTuple):
    """The ``rows`` with split and fold columns added, and the fold sizes for each label."""

    rows: DataFrame
    fold_sizes: Mapping[int, Sequence[int]]


class _BucketPosition(NamedTuple):
    """A target row's hash bucket, its rank within the bucket, and the bucket size."""

    stratum: Hashable
    bucket: int
    rank: int
    bucket_rows: int


def random_draw(key: str, seed: int, salt: Column | str) -> Column:
    """Hash each key to a uniform 64-bit value. Different seeds or salts give independent draws."""
    return xxhash64(lit(seed), lit(salt), col(key))


class RandomOrder:
    """An ordering of the rows in each stratum by ``draw``, with ties broken by ``key``."""

    def __init__(
        self,
        df: DataFrame,
        stratum: Column,
        draw: Column,
        key: str,
        max_sorted_rows: int = MAX_SORTED_ROWS,
    ) -> None:
        self._stratum = stratum
        self._draw = draw
        self._key = col(key)
        self._max_sorted_rows = max_sorted_rows
        self._draws = df.select(stratum, draw, key).toDF("stratum", "draw", "key")
        self._histogram = self._count_buckets(
            self._draws, 64 - _BITS_PER_PASS, _MAX_STRATA
        )
        self.sizes = {
            name: sum(counts.values()) for name, counts in self._histogram.items()
        }

    def parts(self, *split_specs: Mapping[Hashable, Sequence[int]]) -> list[Column]:
        """Return one column per split spec, containing each row's split index.

        A spec maps each stratum to the sizes of splits 0, 1, ...; remaining rows form a final split.
        """
        spec_boundaries = list(map(_compute_boundaries, split_specs))
        boundary_rows = self._rows_at(
            {
                (stratum, rank)
                for bounds in spec_boundaries
                for boundary in bounds
                for stratum, rank in boundary.items()
            }
        )

        def is_after_boundary(boundary: StratumSizes) -> Column:
            boundary_draw = boundary_key = lit(None)
            for stratum, rank in boundary.items():
                row = boundary_rows[stratum, rank]
                in_stratum = self._stratum == stratum
                boundary_draw = when(in_stratum, row["draw"]).otherwise(boundary_draw)
                boundary_key = when(in_stratum, row["key"]).otherwise(boundary_key)
            tie_break = when(self._draw == boundary_draw, self._key > boundary_key)
            return coalesce(tie_break, self._draw > boundary_draw, lit(True)).cast(
                "int"
            )

        return [
            sum(map(is_after_boundary, bounds), lit(0)) for bounds in spec_boundaries
        ]

    def _rows_at(
        self, targets: Collection[tuple[Hashable, int]]
    ) -> dict[tuple, Mapping]:
        """Return the ``draw`` and ``key`` of the row at each (stratum, 1-based rank)."""
        if not targets:
            return {}
        shift = 64 - _BITS_PER_PASS
        positions = [
            _locate_rank(stratum, self._histogram[stratum], rank)
            for stratum, rank in targets
        ]
        while shift >= _BITS_PER_PASS and any(
            pos.bucket_rows > self._max_sorted_rows for pos in positions
        ):
            bucket_draws_df = self._draws_in(positions, shift)
            shift -= _BITS_PER_PASS
            refined_histogram = self._count_buckets(
                bucket_draws_df, shift, len(positions)
            )
            positions = [
                _refine_position(pos, refined_histogram[pos.stratum])
                for pos in positions
            ]

        bucket_window = Window.partitionBy("stratum", "bucket").orderBy("draw", "key")
        candidates_df = (
            self._draws_in(positions, shift)
            .withColumn("bucket", shiftright("draw", shift))
            .withColumn("rank", row_number().over(bucket_window))
            .filter(col("rank").isin([pos.rank for pos in positions]))
        )
        rows_by_position = {
            (row["stratum"], row["bucket"], row["rank"]): row
            for row in collect_bounded(
                candidates_df, len(positions) ** 2, "boundary rows"
            ).to_pylist()
        }
        return {
            target: rows_by_position[pos.stratum, pos.bucket, pos.rank]
            for target, pos in zip(targets, positions)
        }

    def _draws_in(self, positions: Iterable[_BucketPosition], shift: int) -> DataFrame:
        stratum = col("stratum")
        bucket = shiftright("draw", shift)
        predicates = (
            (stratum == pos.stratum) & (bucket == pos.bucket) for pos in positions
        )
        return self._draws.filter(reduce(operator.or_, predicates))

    @staticmethod
    def _count_buckets(
        draws_df: DataFrame, shift: int, max_ranges: int
    ) -> dict[Hashable, dict]:
        counts_df = draws_df.groupBy(
            "stratum", shiftright("draw", shift).alias("bucket")
        ).count()
        histogram: dict[Hashable, dict] = defaultdict(dict)
        for row in collect_bounded(
            counts_df, max_ranges << _BITS_PER_PASS, "hash buckets"
        ).to_pylist():
            histogram[row["stratum"]][row["bucket"]] = row["count"]
        return histogram


def _compute_boundaries(
    split_spec: Mapping[Hashable, Sequence[int]],
) -> list[StratumSizes]:
    """Return the cumulative row count per stratum at the end of each split, omitting zeros."""
    end_ranks = zip(*map(accumulate, split_spec.values()))
    return [
        {stratum: rank for stratum, rank in zip(split_spec, ranks) if rank}
        for ranks in end_ranks
    ]


def _locate_rank(
    stratum: Hashable, counts: Mapping[int, int], rank: int
) -> _BucketPosition:
    buckets = sorted(counts)
    end_ranks = list(accumulate(counts[bucket] for bucket in buckets))
    index = bisect.bisect_left(end_ranks, rank)
    size = counts[buckets[index]]
    return _BucketPosition(
        stratum, buckets[index], rank - (end_ranks[index] - size), size
    )


def _refine_position(
    position: _BucketPosition, refined_counts: Mapping[int, int]
) -> _BucketPosition:
    child_counts = {
        bucket: n
        for bucket, n in refined_counts.items()
        if bucket >> _BITS_PER_PASS == position.bucket
    }
    return _locate_rank(position.stratum, child_counts, position.rank)


def allocate_proportional_quotas(
    sizes: StratumSizes, fraction: float
) -> dict[Hashable, int]:
    """Allocate ``ceil(fraction * n_rows)`` rows across strata by the largest remainder method."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}")
    n_rows = sum(sizes.values())
    total = math.ceil(Fraction(str(fraction)) * n_rows)
    exact_quotas = {
        stratum: Fraction(total * size, max(n_rows, 1))
        for stratum, size in sizes.items()
    }
    quotas = {stratum: math.floor(quota) for stratum, quota in exact_quotas.items()}
    by_remainder = sorted(
        exact_quotas,
        key=lambda stratum: (quotas[stratum] - exact_quotas[stratum], stratum),
    )
    for stratum in by_remainder[: total - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _compute_fold_sizes(sizes: StratumSizes, n_folds: int) -> dict[Hashable, list[int]]:
    """Compute fold sizes per stratum, assigning remainders round-robin to balance fold totals."""
    offset, fold_sizes = 0, {}
    for stratum in sorted(sizes):
        base_size, remainder = divmod(sizes[stratum], n_folds)
        fold_sizes[stratum] = [
            base_size + ((fold - offset) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        offset += sizes[stratum]
    return fold_sizes


def assign_splits(
    df: DataFrame, key: str, settings: SplitSettings, seed: int
) -> SplitAssignment:
    """Assign each row a ``split`` and a ``fold``, both exactly sized and stratified by label.

    Test rows have a null fold. The test set does not depend on the validation fraction or the
    number of folds, so separate jobs hold out the same rows.
    """
    order = RandomOrder(df, col(LABEL), random_draw(key, seed, SPLIT), key)
    if not set(order.sizes) <= {0, 1}:
        raise ValueError(f"{LABEL} must be 0 or 1 in every row")
    test_sizes = allocate_proportional_quotas(order.sizes, settings.test_share)
    remaining_sizes = {
        label: size - test_sizes[label] for label, size in order.sizes.items()
    }
    validation_sizes = allocate_proportional_quotas(
        remaining_sizes, settings.validation_share
    )
    fold_sizes = _compute_fold_sizes(remaining_sizes, settings.folds)
    split_index, fold_index = order.parts(
        {
            label: [test_sizes[label], validation_sizes[label]]
            for label in remaining_sizes
        },
        {
            label: [test_sizes[label], *fold_sizes[label][:-1]]
            for label in remaining_sizes
        },
    )
    split = without_whole_stage_codegen(
        get(lit([TEST, VALIDATION, TRAIN]), split_index)
    )
    fold = without_whole_stage_codegen(
        get(lit(list(range(settings.folds))), fold_index - 1)
    )
    return SplitAssignment(df.withColumns({SPLIT: split, FOLD: fold}), fold_sizes)


def assign_folds_round_robin(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Add a deterministic ``fold`` column, assigned round-robin in key order within each class."""
    numbered_df = with_row_number(df, [LABEL], [key], FOLD)
    return numbered_df.withColumn(FOLD, ((col(FOLD) - 1) % n_folds).cast("int"))


def _take_first_rows(
    df: DataFrame, stratum: Column, draw: Column, key: str, sizes: StratumSizes
) -> DataFrame:
    order = RandomOrder(df, stratum, draw, key)
    (split_index,) = order.parts(
        {name: [min(sizes[name], n)] for name, n in order.sizes.items()}
    )
    return df.filter(split_index == 0)


def exact_sample(df: DataFrame, key: str, size: int, seed: int, salt: str) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    draw = random_draw(key, seed, salt)
    return _take_first_rows(df, lit(salt), draw, key, {salt: size})


def draw_numbered_samples(
    df: DataFrame, key: str, sizes: Mapping[str, int], seed: int
) -> DataFrame:
    """Take independent ``exact_sample`` draws in shared scans, adding ``draw`` and ``position``."""
    candidates_df = df.withColumn("draw", explode(lit(list(sizes))))
    draw = random_draw(key, seed, col("draw"))
    sampled_df = _take_first_rows(
        candidates_df, col("draw"), draw, key, sizes
    ).withColumn("_draw", draw)
    return with_row_number(sampled_df, ["draw"], ["_draw", key], "position").drop(
        "_draw"
    )
