"""Sigma clipping: the mean and standard deviation after iteratively removing outliers."""

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.workspace import cached

# Bounds are inclusive. Widen them slightly so that rounding errors do not clip boundary values.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


@dataclass(frozen=True)
class _ClipState:
    """A group's bounds and round count. Retained values form an interval, so no rows are rewritten."""

    lower: float = -math.inf
    upper: float = math.inf
    rounds: int = 0


def sigma_clip(
    df: DataFrame, period_col: str, value_col: str, sigmas: float = 3.0
) -> DataFrame:
    """Drop values more than ``sigmas`` population standard deviations from the mean until none remain.

    Returns ``rounds``, ``kept_count``, ``dropped_count``, ``mean`` and ``stddev`` per period.
    Values must be finite. Each iteration is one aggregation that collects a row per unconverged
    period to the driver, so ``period_col`` must be non-null and low-cardinality, such as a month.
    """
    with cached(df.select(period_col, value_col)) as values_df:
        states = _clip_until_converged(values_df, period_col, value_col, sigmas)
    bounds = _lookup_bounds(states, df, period_col)
    is_inlier = _is_within(value_col, bounds)
    return df.groupBy(period_col).agg(
        bounds["rounds"].alias("rounds"),
        F.count_if(is_inlier).alias("kept_count"),
        F.count_if(~is_inlier).alias("dropped_count"),
        F.avg(F.when(is_inlier, F.col(value_col))).alias("mean"),
        F.stddev_pop(F.when(is_inlier, F.col(value_col))).alias("stddev"),
    )


def _clip_until_converged(
    df: DataFrame, period_col: str, value_col: str, sigmas: float
) -> dict[str, _ClipState]:
    period_label = F.col(period_col).cast("string")
    states: dict[str, _ClipState] = {}
    unconverged_df = df
    while True:
        stats_df = unconverged_df.groupBy(period_col).agg(
            F.avg(value_col).alias("mean"),
            F.stddev_pop(value_col).alias("stddev"),
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
        )
        updated_states = {}
        for stats in stats_df.withColumn(period_col, period_label).collect():
            state = states.setdefault(stats[period_col], _ClipState())
            if new_state := _narrow_bounds(state, stats, sigmas):
                updated_states[stats[period_col]] = new_state
        if not updated_states:
            return states
        states |= updated_states
        unconverged_df = df.where(
            _is_within(value_col, _lookup_bounds(updated_states, df, period_col))
        )


def _narrow_bounds(state: _ClipState, stats: Row, sigmas: float) -> _ClipState | None:
    """Return a state with narrower bounds, or None if there are no outliers."""
    max_deviation = sigmas * stats.stddev * _ROUNDING_TOLERANCE_FACTOR
    mean = min(max(stats.mean, stats.least), stats.greatest)
    lower = mean - max_deviation
    upper = mean + max_deviation
    if stats.least < lower or stats.greatest > upper:
        return _ClipState(
            max(state.lower, lower), min(state.upper, upper), state.rounds + 1
        )
    return None


def _lookup_bounds(
    states: dict[str, _ClipState], df: DataFrame, period_col: str
) -> Column:
    """Look up each row's period in ``states``, returning null if it is missing."""
    state_schema = "struct<lower: double, upper: double, rounds: int>"
    states_by_label = F.from_json(
        F.lit(json.dumps(states, default=asdict)), f"map<string, {state_schema}>"
    )
    periods = F.map_keys(states_by_label).cast(
        ArrayType(df.schema[period_col].dataType)
    )
    return F.map_from_arrays(periods, F.map_values(states_by_label))[F.col(period_col)]


def _is_within(value_col: str, bounds: Column) -> Column:
    return (F.col(value_col) >= bounds["lower"]) & (F.col(value_col) <= bounds["upper"])
