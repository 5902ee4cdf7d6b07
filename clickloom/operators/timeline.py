"""Skew-aware window functions that distribute a hot key's ordered rows across multiple tasks.

Hot keys are split into slices (see `clickloom.operators.slicing`). A window function is computed within
each slice and then merged with a carry-over value from the key's other slices. Without hot keys, the plan
is a single ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickloom.operators.joins import lookup
from clickloom.operators.slicing import IS_HOT, SLICE, slice_hot_keys, sort_key, spread
from clickloom.scratch import materialize_parquet


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate function and a function that merges two partial results. Null represents an empty input."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)


@dataclass(frozen=True)
class Ordering:
    """The partition keys and sort columns of a window, ascending with nulls last."""

    keys: Sequence[str]
    order: Sequence[str]

    def window(self, backward: bool = False) -> WindowSpec:
        direction = F.desc_nulls_first if backward else F.asc_nulls_last
        return Window.partitionBy(*self.keys).orderBy(*map(direction, self.order))

    def so_far(self, backward: bool = False, inclusive: bool = True) -> WindowSpec:
        """Return an expanding frame. ``backward`` reverses the sort, since Spark rescans a shrinking frame per row."""
        return self.window(backward).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )

    def whole(self) -> WindowSpec:
        return self.window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    Attributes:
        within: Computes the partial result within one slice.
        summary: Aggregates a slice into the summary that the key's other slices need.
        carried: Computes a slice's carry-over value as a window function over the key's ordered summaries.
        merge: Combines the partial result and the carry-over value into the final result.
    """

    within: Callable[[Ordering], Column]
    summary: Callable[[Ordering], Column]
    carried: Callable[[Column, Ordering], Column]
    merge: Callable[[Column, Column], Column]


def row_number() -> SlicedWindowFunction:
    """Return the one-based row number within each key, as a ``bigint``."""
    return replace(
        running_aggregate(SUM, F.lit(1)),
        within=lambda ordering: F.row_number().over(ordering.window()).cast("long"),
    )


def running_aggregate(
    agg: MergeableAggregate,
    value: Column,
    *,
    backward: bool = False,
    inclusive: bool = True,
) -> SlicedWindowFunction:
    """Aggregate ``value`` from the key's first row to the current row, or from its last row if ``backward``."""
    return SlicedWindowFunction(
        within=lambda ordering: agg.aggregate(value).over(
            ordering.so_far(backward, inclusive)
        ),
        summary=lambda ordering: agg.aggregate(value),
        carried=lambda summary, slice_ordering: agg.aggregate(summary).over(
            slice_ordering.so_far(backward, inclusive=False)
        ),
        merge=agg.merge,
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's ``columns`` as a struct, or null for the key's first row."""
    return _adjacent_row(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return the next row's ``columns`` as a struct, or null for the key's last row."""
    return _adjacent_row(F.struct(*columns), F.lead, F.min_by)


def _adjacent_row(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda ordering: offset_fn(value).over(ordering.window()),
        summary=lambda ordering: boundary_agg(value, sort_key(ordering.order)),
        carried=lambda summary, slice_ordering: offset_fn(summary).over(
            slice_ordering.window()
        ),
        merge=F.coalesce,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, with hot keys split into slices.

    Attributes:
        hot_part: An optional, cheaper plan for reading only the hot keys' rows.
        size: The estimated row count, or 0 for a small input.
    """

    sliced_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot_part: DataFrame | None = None
    size: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Create a timeline ordered per key, nulls last. The last column of ``order_by`` is the tie-breaking id."""
        sliced_df, estimated_count = slice_hot_keys(df, keys, order_by)
        return cls(sliced_df, keys, order_by, size=estimated_count)

    @property
    def has_hot_keys(self) -> bool:
        return SLICE in self.sliced_rows.columns

    @property
    def rows(self) -> DataFrame:
        return self.sliced_rows.drop(IS_HOT, SLICE)

    @property
    def hot_rows(self) -> DataFrame:
        return self.hot_part or self.sliced_rows.filter(IS_HOT)

    @property
    def within_slices(self) -> Ordering:
        return Ordering(
            [*self.keys, SLICE] if self.has_hot_keys else self.keys, self.order
        )

    @property
    def across_slices(self) -> Ordering:
        return Ordering(self.keys, [SLICE])

    def computed_once(self) -> Timeline:
        """Materialize the rows if computing carry-over values would read them again. Use for expensive inputs."""
        return (
            replace(
                self, sliced_rows=materialize_parquet(self.sliced_rows), hot_part=None
            )
            if self.has_hot_keys
            else self
        )

    def spread_out(self) -> Timeline:
        """Repartition a large or wide input with `spread`. Downstream windows reuse this shuffle."""
        if not self.size:
            return self
        df = spread(self.sliced_rows, self.within_slices.keys, self.size)
        return replace(
            self, sliced_rows=df, hot_part=self.hot_rows if self.has_hot_keys else None
        )

    def one_per_place(self, version_col: str, tombstone_col: str) -> Timeline:
        """Deduplicate on the key and order columns, keeping the row with the highest ``version_col``.

        A group is dropped entirely if any of its rows has a non-null ``tombstone_col``. Duplicates are adjacent
        within one slice, so this shares its shuffle and sort with downstream windows.
        """
        sort_cols = (
            *map(F.asc_nulls_last, self.order),
            F.desc_nulls_last(tombstone_col),
            F.desc_nulls_last(version_col),
        )
        dedup_key = F.struct(*self.order)
        window = Window.partitionBy(*self.within_slices.keys).orderBy(*sort_cols)
        should_keep = ~F.lag(dedup_key).over(window).eqNullSafe(dedup_key) & F.isnull(
            tombstone_col
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("_kept", should_keep)
                .filter("_kept")
                .drop("_kept", version_col, tombstone_col)
            )

        hot_df = deduplicate(self.hot_rows) if self.has_hot_keys else None
        return replace(self, sliced_rows=deduplicate(self.sliced_rows), hot_part=hot_df)

    def measure(self, **window_fns: SlicedWindowFunction) -> Timeline:
        """Add one column per window function. Later calls can reference these columns and reuse the same slices."""
        ordering = self.within_slices
        df = self.sliced_rows.withColumns(
            {name: fn.within(ordering) for name, fn in window_fns.items()}
        )
        if self.has_hot_keys:
            carry_fns = {f"_carried_{name}": fn for name, fn in window_fns.items()}
            carry_df = (
                self.hot_rows.groupBy(*ordering.keys)
                .agg(
                    *(
                        fn.summary(ordering).alias(name)
                        for name, fn in carry_fns.items()
                    )
                )
                .withColumns(
                    {
                        name: fn.carried(F.col(name), self.across_slices)
                        for name, fn in carry_fns.items()
                    }
                )
            )
            merged_cols = {
                name: fn.merge(F.col(name), F.col(f"_carried_{name}"))
                for name, fn in window_fns.items()
            }
            df = (
                self.with_carries(df, carry_df)
                .withColumns(merged_cols)
                .drop(*carry_fns)
            )
        return replace(self, sliced_rows=df, hot_part=None)

    def with_carries(self, df: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Broadcast-join the carry-over values, which have one row per hot slice.

        There is at most one row per hot key plus one per slice boundary, so at most 2 * `MAX_CUTS` in total.
        """
        return lookup(df, F.broadcast(carry_df), self.within_slices.keys)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a one-based ``int`` row number, partitioned by ``keys`` and ordered by ``order_by``."""
    numbered_df = (
        Timeline.of(df, keys, order_by)
        .spread_out()
        .measure(**{output_col: row_number()})
        .rows
    )
    return numbered_df.withColumn(output_col, F.col(output_col).cast("int"))
