"""Upsert (merge by key) into a versioned Parquet table.

Parquet files are immutable and the built-in catalog has no ``MERGE``, so a
merge writes the next version of the table: rows whose key does not occur in
the batch pass through an anti-join untouched, and only the keys present in
the batch are re-decided (latest row wins).  The batch's key set is computed,
so its size is known only at run time: adaptive execution turns the key joins
into broadcast joins when the batch is small and shuffles on the key
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.latest import latest_per_key


def merge_latest(
    stored: DataFrame | None,
    batch: DataFrame,
    key: str,
    order: Sequence[str | Column],
) -> DataFrame:
    """Stored rows merged with a batch: per key the greatest ``order`` wins.

    Applying the same batch twice gives the same table, and batches may come
    in any order: the pick depends only on the ordering values.
    """
    batch_latest = latest_per_key(batch, key, order)
    if stored is None:
        return batch_latest
    keys = batch_latest.select(F.col(key).alias("_key"))
    same = F.col(key).eqNullSafe(F.col("_key"))  # rows without a key are one row, too
    untouched = stored.join(keys, same, "left_anti")
    touched = stored.join(keys, same, "left_semi").select(*batch_latest.columns)
    decided = latest_per_key(touched.unionByName(batch_latest), key, order)
    return untouched.select(*batch_latest.columns).unionByName(decided)
