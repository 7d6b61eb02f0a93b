"""Ordered window functions over groups that may be too large for one task.

A standard window processes each group in a single task. Here, large groups are range-partitioned
into consecutive *slices*. The window runs within each slice, and one summary row per slice
propagates state (the preceding row, the running sum) across slice boundaries. Results are
identical to those of a standard window regardless of the split points.

Rows with equal sort keys stay in one slice, so deduplicate first or add a tie-breaker.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.operators.joins import lookup_join
from skyledger.operators.sampling import hash_sample
from skyledger.workspace import materialize

# Target average rows per slice. Slices grow larger once the MAX_CUTS limit is reached.
SLICE_ROWS_SETTING = "spark.skyledger.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
MAX_CUTS = 16_384

# Splitting at every sampled row would make the largest slice about ten times the average size.
_SAMPLE_ROWS_PER_SLICE = 8

_SLICE_COLUMN = "_slice"
_FIRST = Window.unboundedPreceding
_HERE = Window.currentRow


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into within-slice and cross-slice steps."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    between: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_struct(*columns: Column | str) -> WindowFunction:
    """Return the previous row's columns as a struct, or null for the first row of a group."""
    return _build_offset_function(columns, F.lag, F.max_by)


def lead_struct(*columns: Column | str) -> WindowFunction:
    """Return the next row's columns as a struct, or null for the last row of a group."""
    return _build_offset_function(columns, F.lead, F.min_by)


def running_sum(value: Column | str) -> WindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return WindowFunction(
        inside=lambda window: F.sum(value).over(window.rowsBetween(_FIRST, _HERE)),
        summary=F.sum(value),
        between=lambda total, window: F.sum(total).over(window.rowsBetween(_FIRST, -1)),
        combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def preceding_max(value: Column | str) -> WindowFunction:
    """Return the maximum non-null value of all preceding rows, or null if there is none."""
    return _build_preceding_extremum(value, F.max, F.greatest)


def preceding_min(value: Column | str) -> WindowFunction:
    """Return the minimum non-null value of all preceding rows, or null if there is none."""
    return _build_preceding_extremum(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows for window functions. Create with ``build_ordered_groups``."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order_by: tuple[str, ...]
    _in_large_group: Column | None = None
    _windowed: bool = False

    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN, "_order")

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows. Subsequent window functions see only matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **functions: WindowFunction) -> "OrderedGroups":
        """Add one column per window function. Names must not collide with key or order columns."""
        if self._in_large_group is None:
            window = Window.partitionBy(*self._keys).orderBy(*self._order_by)
            window_exprs = {
                name: function.inside(window) for name, function in functions.items()
            }
            return replace(self, _rows=self._rows.withColumns(window_exprs))

        # The rows are read twice below, so materialize them to avoid recomputing earlier windows.
        df = materialize(self._rows, "slices") if self._windowed else self._rows
        slice_keys = [*self._keys, _SLICE_COLUMN]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self._order_by)
        cross_slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        summaries_df = (
            df.where(self._in_large_group)
            .groupBy(*slice_keys)
            .agg(
                *(function.summary.alias(name) for name, function in functions.items())
            )
        )
        carry_exprs = [
            f.between(F.col(name), cross_slice_window).alias(name)
            for name, f in functions.items()
        ]
        # A group with n split points has n + 1 slices, so this has at most 2 * MAX_CUTS rows.
        carry_df = F.broadcast(
            summaries_df.select(*slice_keys, F.struct(*carry_exprs).alias("_carried"))
        )

        df = df.withColumns(
            {name: f.inside(slice_window) for name, f in functions.items()}
        )
        df = lookup_join(df, carry_df, slice_keys, "left").withColumns(
            {
                name: f.combine(F.col(name), F.col("_carried")[name])
                for name, f in functions.items()
            }
        )
        return replace(self, _rows=df.drop("_carried"), _windowed=True)


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Group ``df`` by ``keys``, ordered by ``order_by`` ascending with nulls first.

    Scans the key and order columns once to find the large groups and their split points.
    """
    df = df.withColumn("_order", F.struct(*order_by))
    group_hash = F.xxhash64(*keys)
    sort_key = F.struct(group_hash.alias("group"), "_order")
    split_points = _cuts(df.select(sort_key.alias("point")))
    if not split_points:
        return OrderedGroups(df, tuple(keys), tuple(order_by))

    is_large = group_hash.isin(list(split_points))
    keyed_df = df.withColumn("_point", F.when(is_large, sort_key))
    sliced_df = _assign_slices(
        keyed_df, list(chain.from_iterable(split_points.values()))
    )
    return OrderedGroups(
        sliced_df.drop("_point"), tuple(keys), tuple(order_by), is_large
    )


def _assign_slices(df: DataFrame, split_points: list[str]) -> DataFrame:
    """Set each row's slice id to the number of split points below its sort key.

    Uses one projection per binary search step. A fold over an array would be interpreted and
    several times slower.
    """
    level_type = ArrayType(df.schema["_point"].dataType)
    df = df.withColumn(_SLICE_COLUMN, F.lit(0))
    for height in reversed(range(len(split_points).bit_length())):
        stride = 1 << height
        level = F.from_json(
            F.lit(f"[{','.join(split_points[stride - 1 :: 2 * stride])}]"), level_type
        )
        is_above = (F.get(level, F.col(_SLICE_COLUMN)) < F.col("_point")).eqNullSafe(
            True
        )
        df = df.withColumn(
            _SLICE_COLUMN, F.col(_SLICE_COLUMN) * 2 + is_above.cast("int")
        )
    return df


def _cuts(sort_keys_df: DataFrame) -> dict[int, list[str]]:
    """Return each large group's sorted split points as JSON, at most MAX_CUTS in total."""
    slice_rows = int(
        sort_keys_df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    step = min(_SAMPLE_ROWS_PER_SLICE, max(1, slice_rows // _SAMPLE_ROWS_PER_SLICE))
    sample_df = hash_sample(
        sort_keys_df, ["point"], slice_rows // step, MAX_CUTS * step
    )
    as_json = F.to_json("point", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    sorted_rows = (
        sample_df.orderBy("point")
        .select("point.group", as_json.alias("json"))
        .collect()
    )
    return {
        group_hash: split_points
        for group_hash, group_rows in groupby(sorted_rows, key=lambda row: row.group)
        if (split_points := [row.json for row in group_rows][step::step])
    }


def _build_offset_function(
    columns: Sequence[Column | str], offset_fn: Callable, boundary_agg: Callable
) -> WindowFunction:
    value = F.struct(*columns)

    def shift_within_slice(window: WindowSpec) -> Column:
        if not all(
            isinstance(column, str) and column.isidentifier() for column in columns
        ):
            return offset_fn(value).over(window)
        # Shift plain columns individually to avoid shuffling both the columns and their struct.
        shifted = (offset_fn(column).over(window).alias(column) for column in columns)
        return F.when(offset_fn(F.lit(True)).over(window), F.struct(*shifted))

    return WindowFunction(
        inside=shift_within_slice,
        summary=boundary_agg(value, "_order"),
        between=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        combine=F.coalesce,
    )


def _build_preceding_extremum(
    value: Column | str, aggregate: Callable, combine: Callable
) -> WindowFunction:
    def aggregate_preceding(column: Column | str, window: WindowSpec) -> Column:
        return aggregate(column).over(window.rowsBetween(_FIRST, -1))

    return WindowFunction(
        lambda window: aggregate_preceding(value, window),
        aggregate(value),
        aggregate_preceding,
        combine,
    )
