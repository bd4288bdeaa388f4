"""Skew-aware window functions for order-dependent values, such as a key's previous poll.

A window sorts all rows of a key in one task, and one feed, game or team may account for much of
the table. ``Timeline`` detects these hot keys first and range-partitions them into slices that are
sorted independently. Each slice is then joined to a single row of carry-over state from the
preceding slices, covering all added columns. Other keys use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtside.operators.relational import high_cardinality_first
from courtside.operators.skew import (
    hot_key_condition,
    repartition_by_row_count,
    target_split_count,
)
from courtside.workspace import materialize, materialize_with_count

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, 0)


@dataclass(frozen=True)
class _SlicedColumnSpec:
    """Specification of a window column that is computed per slice and adjusted for earlier slices.

    ``within`` computes the slice-local column, and ``summary`` takes that column and aggregates the
    slice. ``carry`` derives each slice's carry-over value from the key's slice summaries, and
    ``combine`` merges that value into the slice-local column.
    """

    name: str
    backwards: bool
    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.backwards else F.asc, order_by)
        )


@dataclass(frozen=True)
class Timeline:
    """Builder for window columns over each key's ordered rows. ``rows`` returns the result.

    All columns are computed together from the input, so they cannot reference each other.
    """

    _rows: DataFrame
    _row_count: int
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_hot: Column | None
    _backwards: bool = False
    _additions: tuple[_SlicedColumnSpec, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Timeline":
        """Create a timeline, eagerly materializing ``df``. The keys must be non-null."""
        materialized, count = materialize_with_count(df)
        return cls(
            materialized,
            count,
            high_cardinality_first(*keys),
            order_by,
            hot_key_condition(materialized, count, keys),
        )

    @property
    def rows(self) -> DataFrame:
        """The input with the added columns. Hot key rows are eagerly sorted and materialized."""
        specs = {f"_added_{index}": spec for index, spec in enumerate(self._additions)}
        if self._is_hot is None:
            df = self._walked(self._rows, self._keys, specs)
        else:
            non_hot_df = self._walked(
                self._rows.filter(~self._is_hot), self._keys, specs
            )
            df = non_hot_df.unionByName(self._walked_in_slices(specs))
        return df.withColumns(
            {specs[temp_col].name: F.col(temp_col) for temp_col in specs}
        ).drop(*specs)

    def reversed(self) -> "Timeline":
        """Reverse the sort order for columns added after this call."""
        return replace(self, _backwards=not self._backwards)

    def previous(self, name: str, value: Column) -> "Timeline":
        """Add the last non-null ``value`` before the current row."""
        last_by = F.min_by if self._backwards else F.max_by
        return self._add(
            name,
            within=lambda window: _previous_non_null(value, window),
            summary=lambda _: last_by(
                value, F.when(value.isNotNull(), F.struct(*self._order))
            ),
            carry=_previous_non_null,
            combine=F.coalesce,
        )

    def running_sum(self, name: str, value: Column) -> "Timeline":
        """Add the cumulative sum of ``value``, including the current row."""
        return self._running(name, value, F.sum, _add_ignoring_nulls)

    def running_min(self, name: str, value: Column) -> "Timeline":
        return self._running(name, value, F.min, F.least)

    def running_max(self, name: str, value: Column) -> "Timeline":
        return self._running(name, value, F.max, F.greatest)

    def run_number(self, name: str, *columns: str) -> "Timeline":
        """Number runs of consecutive equal ``columns`` values from 1, using null-safe equality."""
        run_key = F.struct(*columns)

        def number_runs(window: WindowSpec) -> Column:
            starts_run = ~run_key.eqNullSafe(F.lag(run_key).over(window))
            return F.sum(starts_run.cast("bigint")).over(
                window.rowsBetween(*_CUMULATIVE_FRAME)
            )

        def summarize_slice(run_id: Column) -> Column:
            boundaries = (
                F.min_by(run_key, run_id).alias("first"),
                F.max_by(run_key, run_id).alias("last"),
            )
            return F.struct(*boundaries, F.max(run_id).alias("runs"))

        def compute_offset(summary: Column, window: WindowSpec) -> Column:
            continues_run = summary["first"].eqNullSafe(
                F.lag(summary["last"]).over(window)
            )
            new_runs = summary["runs"] - continues_run.cast("bigint")
            return (
                F.sum(new_runs).over(window.rowsBetween(*_CUMULATIVE_FRAME))
                - summary["runs"]
            )

        return self._add(
            name,
            within=number_runs,
            summary=summarize_slice,
            carry=compute_offset,
            combine=_add_ignoring_nulls,
        )

    def _running(
        self, name: str, value: Column, agg_func: Callable, combine: Callable
    ) -> "Timeline":
        return self._add(
            name,
            within=lambda window: agg_func(value).over(
                window.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            summary=lambda _: agg_func(value),
            carry=lambda summary, window: agg_func(summary).over(
                window.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine=combine,
        )

    def _add(self, name: str, **callbacks: Callable) -> "Timeline":
        spec = _SlicedColumnSpec(name, self._backwards, **callbacks)
        return replace(self, _additions=(*self._additions, spec))

    def _walked(
        self, df: DataFrame, keys: Sequence[str], specs: dict[str, _SlicedColumnSpec]
    ) -> DataFrame:
        return repartition_by_row_count(df, self._row_count, *keys).withColumns(
            {
                temp_col: spec.within(spec.window(keys, self._order))
                for temp_col, spec in specs.items()
            }
        )

    def _walked_in_slices(self, specs: dict[str, _SlicedColumnSpec]) -> DataFrame:
        # Slices are hash-partitioned, so use several per partition to even out collisions.
        num_slices = 4 * target_split_count(self._rows.sparkSession)
        slice_keys = [*self._keys, _SLICE]
        range_partitioned = self._rows.filter(self._is_hot).repartitionByRange(
            num_slices, *self._keys, *self._order
        )
        sliced_df = range_partitioned.withColumn(_SLICE, F.spark_partition_id())
        partial_df = materialize(self._walked(sliced_df, slice_keys, specs))
        summary_exprs = []
        carry_exprs = {}
        final_exprs = {}
        for temp_col, spec in specs.items():
            state_col = f"{temp_col}_held"
            summary_exprs.append(spec.summary(F.col(temp_col)).alias(state_col))
            carry_exprs[state_col] = spec.carry(
                F.col(state_col), spec.window(self._keys, [_SLICE])
            )
            final_exprs[temp_col] = spec.combine(F.col(temp_col), F.col(state_col))
        carry_df = (
            partial_df.groupBy(*slice_keys).agg(*summary_exprs).withColumns(carry_exprs)
        )
        return (
            partial_df.join(carry_df, slice_keys)
            .withColumns(final_exprs)
            .drop(_SLICE, *carry_exprs)
        )


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def _previous_non_null(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(window.rowsBetween(*_PRECEDING_FRAME))
