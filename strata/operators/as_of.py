"""As-of joins: the version of a key that was valid at a row's time.

An inequality join would compare every row with every version of its key.
Here rows and versions are sorted together by key and time, and each row takes
the last version before it.  The sort deals a key with very many rows over
several partitions; what a partition needs from the ones before it is a single
version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.workspace import shared_root


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, at: str, columns: Sequence[str], since: str = "valid_from"
) -> DataFrame:
    """``rows`` with ``columns`` of the newest version of ``key`` that began at
    time ``at`` or before.

    Versions are valid until the next one begins.  Where none is (no key, no
    time, unknown key, or before its first version) the columns are NULL; no
    row is lost or repeated.  ``(key, since)`` must be unique in ``versions``,
    and ``rows`` must not have ``columns`` yet.
    """
    shared_root(rows.sparkSession)
    version, row = F.struct(*columns), F.struct(*rows.columns)
    known = versions.filter(F.col(key).isNotNull() & F.col(since).isNotNull())
    known = known.select(F.col(key).alias("_key"), F.col(since).alias("_time"), F.lit(0).alias("_kind"), version.alias("_version"))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_time"), F.lit(1).alias("_kind"), row.alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True)
    parted = both.repartitionByRange("_key", "_time", "_kind").withColumn("_part", F.spark_partition_id()).checkpoint()

    newest = F.when(F.col("_kind") == 0, F.struct("_key", "_version"))
    tails = parted.groupBy("_part").agg(F.max_by(newest, F.when(F.col("_kind") == 0, F.struct("_key", "_time"))).alias("_tail"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    carried = tails.select("_part", F.last("_tail", ignorenulls=True).over(earlier).alias("_carried"))

    so_far = Window.partitionBy("_part", "_key").orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = parted.withColumn("_here", F.last("_version", ignorenulls=True).over(so_far)).filter("_kind = 1").join(carried, "_part")
    before = F.when(F.col("_carried._key") == F.col("_key"), F.col("_carried._version"))
    value = F.when(F.col("_time").isNotNull(), F.coalesce("_here", before))
    return found.select("_row.*", value.alias("_value")).select(*rows.columns, *[F.col("_value")[c].alias(c) for c in columns])
