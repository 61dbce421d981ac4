"""What each batch changed in a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.latest import latest_per_key


def batch_changes(
    stored: DataFrame | None, rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], batch: str = "batch"
) -> DataFrame:
    """The rows of a keyed table that each batch adds or alters.

    After a batch, a key's row is the greatest by ``order`` of ``stored`` and
    all batches up to it.  Returned are ``batch``, ``change`` (``insert`` or
    ``update``), the key, ``columns`` and the ordering columns, where the row is
    new or differs in ``columns`` from the one before (NULL equal to NULL).
    Batches are taken in ascending order of ``batch``, all in one pass: a key
    has one row per batch at most when they are compared.
    """
    kept = [key, *dict.fromkeys([*columns, *order])]
    latest = latest_per_key(rows.select(batch, *kept), [key, batch], order)
    if stored is not None:
        touched = latest.select(F.col(key).alias("_touched")).distinct()
        old = stored.select(*kept).join(touched, F.col(key).eqNullSafe(F.col("_touched")), "left_semi")
        latest = latest.unionByName(old, allowMissingColumns=True)  # no batch: before all others
    by_batch = Window.partitionBy(key).orderBy(F.asc_nulls_first(batch))
    so_far = by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = latest.select(key, batch, F.max_by(F.struct(*kept), F.struct(*order)).over(so_far).alias("_state"))
    value = F.struct(*[F.col(f"_state.{c}") for c in columns])
    states = states.withColumn("_before", F.lag(value).over(by_batch)).withColumn("_first", F.row_number().over(by_batch) == 1)
    changed = states.filter(F.col(batch).isNotNull() & (F.col("_first") | ~value.eqNullSafe(F.col("_before"))))
    return changed.select(batch, F.when(F.col("_first"), "insert").otherwise("update").alias("change"), "_state.*")
