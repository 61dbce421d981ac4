"""Pick one row per key by an ordering, as an aggregate.

``max_by`` over a struct is an ordinary aggregate: Spark combines it on the
map side before the shuffle, so a key holding a third of all rows costs one
partial row per task instead of a giant window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arrival_order(source_file: str = "source_file") -> Column:
    """Where a row arrived: its source file, then its stored position.

    Must be applied to a DataFrame read straight from Parquet or CSV files
    (it uses the hidden ``_metadata`` column).
    """
    return F.struct(
        F.col(source_file).alias("source_file"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are greatest.

    ``order`` is compared left to right; a NULL value ranks lowest.  Include a
    unique tie-breaker (such as an arrival position) for a deterministic pick.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def distinct_with_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Each distinct row once, with the number of input rows it stands for.

    NULLs compare equal, as in ``GROUP BY``.  Partial aggregation folds copies
    on the map side, so a row repeated millions of times does not skew.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def one_row_per_key(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Drop rows repeating a key whose rows are identical copies."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)
