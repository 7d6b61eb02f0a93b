"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.session import SHUFFLE_PARTITIONS
from skyledger.workspace import materialize

# Grid cell width for the band join, as a multiple of the tolerance. Wider cells replicate fewer
# rows into neighbouring cells but compare more non-matching pairs.
_TOLERANCES_PER_CELL = 8

# Cells with more rows than this on either side are split into blocks that are joined pairwise.
BLOCK_ROWS = 2048


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key aggregate of unknown size, using null-safe key equality.

    Adaptive query execution broadcasts the lookup if it is small and otherwise splits skewed
    partitions. It cannot split them while the lookup retains the partitioning of its aggregation,
    so the join uses a struct of the keys to force a separate shuffle.

    An anti join on a single ``bigint`` key skips the struct to save memory.
    """
    if how == "left_anti" and [lookup_df.schema[key].dataType for key in keys] == [
        LongType()
    ]:
        lookup_keys_df = lookup_df.select(F.col(keys[0]).alias("_lookup_key"))
        return df.join(
            lookup_keys_df,
            _null_safe_numeric_eq(F.col(keys[0]), F.col("_lookup_key")),
            how,
        )

    join_key = F.struct(*keys).alias("_lookup_key")
    value_cols = [column for column in lookup_df.columns if column not in keys]
    joined_df = df.select("*", join_key).join(
        lookup_df.select(join_key, *value_cols), "_lookup_key", how
    )
    return joined_df.drop("_lookup_key")


def _null_safe_numeric_eq(a: Column, b: Column) -> Column:
    """Build a null-safe equality on a single numeric join key to keep Spark's hash table small."""
    nulls_match = F.when(a.isNull(), b.isNull()).otherwise(b.isNotNull())
    return (F.coalesce(a, F.lit(0)) == F.coalesce(b, F.lit(0))) & nulls_match


def band_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Pair rows with equal keys and finite values within tolerance, as structs ``a`` and ``b``.

    ``tolerances`` gives the maximum absolute difference per column. Rows are joined on grid cells:
    each right row is assigned to one cell, and each left row is replicated to every cell within
    its tolerance. Each pair is therefore emitted exactly once, and distant rows are never compared.
    """
    if not all(tolerance > 0 for tolerance in tolerances.values()):
        raise ValueError("tolerances must be positive")
    left_cells_df = left_df.select(*keys, F.struct(*left_df.columns).alias("a"))
    right_cells_df = right_df.select(*keys, F.struct(*right_df.columns).alias("b"))
    cell_cols, conditions = [], []
    for column, tolerance in tolerances.items():
        a, b, cell_col = F.col("a")[column], F.col("b")[column], f"_cell_{column}"
        # A difference just over the tolerance can round down to it, so pad the search radius.
        radius = tolerance * 1.001
        candidate_cells = [
            _grid_cell(a + offset, tolerance) for offset in (-radius, 0.0, radius)
        ]
        left_cells_df = left_cells_df.withColumn(
            cell_col, F.explode(F.array_distinct(F.array(*candidate_cells)))
        )
        right_cells_df = right_cells_df.withColumn(cell_col, _grid_cell(b, tolerance))
        cell_cols.append(cell_col)
        conditions.append(F.abs(a - b) <= tolerance)
    pairs_df = _join_in_blocks(
        left_cells_df, right_cells_df, [*keys, *cell_cols], block_rows
    )
    return pairs_df.where(reduce(and_, conditions)).select(*keys, "a", "b")


def _join_in_blocks(
    left_df: DataFrame, right_df: DataFrame, cell_keys: list[str], block_rows: int
) -> DataFrame:
    """Join the structs ``a`` and ``b`` on ``cell_keys``, salting skewed cells across many tasks."""
    by_cell = left_df.unionByName(right_df, allowMissingColumns=True).groupBy(
        *cell_keys
    )
    block_counts_df = by_cell.agg(
        *(F.ceil(F.count(side) / block_rows).alias(f"{side}_blocks") for side in "ab")
    )
    skewed_cells_df = materialize(
        block_counts_df.where(F.col("a_blocks") * F.col("b_blocks") > 1),
        "crowded_cells",
    )
    if skewed_cells_df.isEmpty():
        return left_df.join(right_df, cell_keys)

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts_df = df.join(skewed_cells_df, cell_keys, "left").fillna(
            1, ["a_blocks", "b_blocks"]
        )
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        )
        block_id = F.pmod(F.xxhash64(side), f"{side}_blocks")
        salted_df = with_counts_df.withColumns(
            {f"{side}_block": block_id, f"{other_side}_block": other_block_ids}
        )
        # Spark would otherwise coalesce these small partitions, although they produce many pairs.
        return salted_df.repartition(
            int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *salted_keys
        )

    salted_keys = [*cell_keys, "a_block", "b_block"]
    return add_salt(left_df, "a", "b").join(add_salt(right_df, "b", "a"), salted_keys)


def _grid_cell(value: Column, tolerance: float) -> Column:
    # Cell ids are doubles to avoid integer overflow. Adding zero normalizes -0.0 to 0.0.
    return F.rint(value / (tolerance * _TOLERANCES_PER_CELL)) + 0.0
