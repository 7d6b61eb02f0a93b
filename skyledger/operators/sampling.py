"""Small samples for choosing split points or initial values. Results are never sampled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(
    df: DataFrame, hash_cols: Sequence[str], one_in_n: int, max_rows: int
) -> DataFrame:
    """Sample about ``1 / one_in_n`` of the distinct rows, uniformly capped at ``max_rows``.

    Rows are selected by hashing ``hash_cols``, so partitioning and retries don't change the sample.
    """
    row_hash = F.xxhash64(*hash_cols)
    sample_df = df.where(row_hash <= -(2**63) + (2**64 - 1) // one_in_n).distinct()
    return sample_df.orderBy(row_hash).limit(max_rows)
