"""Type 2 slowly changing dimensions (row history with validity intervals).

Validity intervals come from a lead over (key, time) computed on range
partitions, so a key with a huge number of versions does not end up in one
task.

A version is one (key, timestamp).  Repeated rows of a version collapse and
differing rows of one version resolve to the later-arriving row.  Intervals
are ``[valid_from, valid_to)`` with ``valid_to`` NULL for the current version.
History merges re-decide only the keys present in the new batch; every other
key's history passes through an anti-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.latest import latest_per_key
from strata.operators.ordering import next_within_key
from strata.sinks.tables import commit, current_version


def history(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    ts: str = "created_at",
    arrival: str = "_arrival",
) -> DataFrame:
    """Versions of each ``key`` with ``valid_from``, ``valid_to`` and
    ``is_current``; rows without a timestamp are rejected.

    The result keeps ``arrival`` so later merges can apply the same tie rule.
    """
    versions = latest_per_key(
        rows.filter(F.col(ts).isNotNull()).select(key, ts, *columns, arrival), [key, ts], [arrival]
    )
    with_next = next_within_key(versions, key, ts, "valid_to")
    return with_next.select(
        key,
        F.col(ts).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *columns,
        arrival,
    )


def merge_history(
    stored: DataFrame | None,
    batch: DataFrame,
    key: str,
    columns: Sequence[str],
    ts: str = "created_at",
    arrival: str = "_arrival",
) -> DataFrame:
    """Stored history with a batch's versions merged in.

    New versions are added, a late version is slotted between stored ones
    (closing the earlier interval at its time) and a replayed batch changes
    nothing.
    """
    if stored is None:
        return history(batch, key, columns, ts, arrival)
    incoming = batch.filter(F.col(ts).isNotNull()).select(key, ts, *columns, arrival)
    keys = incoming.select(key).distinct()
    untouched = stored.join(keys, key, "left_anti")
    as_rows = stored.join(keys, key, "left_semi").select(
        key, F.col("valid_from").alias(ts), *columns, arrival
    )
    redone = history(as_rows.unionByName(incoming), key, columns, ts, arrival)
    return untouched.select(*redone.columns).unionByName(redone)


def apply_batch(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    key: str,
    columns: Sequence[str],
    ts: str = "created_at",
    arrival: str = "_arrival",
    stored: tuple[int, str] | None = None,
    label: str | None = None,
) -> tuple[int, str]:
    """Merge a batch into the versioned history table at ``root``.

    ``stored`` is the current (version, path) when the caller tracks it, which
    saves reading the version log in a loop over batches.  Returns the new
    (version, path).
    """
    if stored is None:
        number, path = current_version(spark, root)
    else:
        number, path = stored
    existing = spark.read.parquet(path) if path else None
    return commit(merge_history(existing, batch, key, columns, ts, arrival), root, after=number, label=label)
