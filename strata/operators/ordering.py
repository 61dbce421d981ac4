"""Positions and running totals without a single-task global window.

A ``Window.orderBy`` with no partition pulls every row into one task.  These
helpers instead aggregate to a small table first (one row per file or per
chunk of a file), run the ordered window on that metadata-sized table, and
join the offsets back; adaptive execution broadcasts them when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.workspace import shared_root

# Rows per numbering chunk: bounds the size of every window partition.
CHUNK_ROWS = 1 << 20


def running_total(
    counts: DataFrame,
    order_col: str,
    value_col: str,
    total_col: str,
) -> DataFrame:
    """Add a running sum of ``value_col`` in ``order_col`` order.

    Meant for small, already aggregated inputs (one row per file or day).
    """
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn(total_col, F.sum(value_col).over(w))


def running_sum(df: DataFrame, order_col: str, value_col: str, total_col: str) -> DataFrame:
    """Add the sum of ``value_col`` over all rows up to each one, in the order
    of the unique ``order_col``.

    Rows are range-partitioned by ``order_col``; each partition sums its own,
    and the sums of the partitions before it (one row each) are added.
    """
    shared_root(df.sparkSession)
    parted = df.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("_part").agg(F.sum(value_col).alias("_sum"))
    offsets = offsets.select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    so_far = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parted.withColumn("_local", F.sum(value_col).over(so_far))
    return local.join(offsets, "_part").select(*df.columns, (F.col("_offset") + F.col("_local")).alias(total_col))


def number_rows_within(df: DataFrame, group_col: str, index_col: str = "row_index") -> DataFrame:
    """Number rows 0, 1, 2, ... within each ``group_col`` in stored order.

    Stored order is file path, then the row's position in its Parquet file.
    ``df`` must come straight from a Parquet scan (it reads ``_metadata``).
    Work is split into chunks of at most ``CHUNK_ROWS`` stored rows per file:
    each chunk is numbered locally by a window over that chunk alone, and a
    prefix sum over the per-chunk counts (a small table) gives each chunk's
    offset, so a group holding a third of all rows still spreads over many
    tasks.
    """
    base = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    ).withColumn("_chunk", F.floor(F.col("_pos") / F.lit(CHUNK_ROWS)))
    chunk_counts = base.groupBy(group_col, "_file", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    w_prefix = (
        Window.partitionBy(group_col)
        .orderBy("_file", "_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = chunk_counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_prefix), F.lit(0))).drop("_n")
    w_local = Window.partitionBy(group_col, "_file", "_chunk").orderBy("_pos")
    local = base.withColumn("_local", F.row_number().over(w_local) - 1)
    joined = local.join(offsets, [group_col, "_file", "_chunk"], "inner")
    out_cols = [c for c in df.columns]
    return joined.select(*out_cols, (F.col("_offset") + F.col("_local")).cast("bigint").alias(index_col))


def rank_rows(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3, ... in ``order`` without a one-task window.

    Rows are range-partitioned by ``order`` and materialized once with their
    partition number (a checkpoint in the shared folder fixes the ranges).
    Each partition is numbered locally, and a prefix sum over the per-partition
    counts -- one row per partition -- supplies the offsets.  ``order`` must
    be a total order (end it with a unique column) for a deterministic rank.
    """
    shared_root(df.sparkSession)
    parted = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w_prefix = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w_prefix), F.lit(0))).drop("_n")
    local = parted.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    ranked = local.join(offsets, "_part")
    return ranked.select(
        (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col), *[F.col(c) for c in df.columns]
    )


def next_within_key(df: DataFrame, key: str, order_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the next ``order_col`` value of the same ``key``.

    Equivalent to ``lead(order_col)`` over ``partitionBy(key).orderBy(order_col)``,
    but rows are range-partitioned on (key, order_col), so a key holding a third
    of all rows is spread over many partitions: each partition computes the
    lead locally and its last row of a key takes its successor from the head of
    the next non-empty partition (one row per partition).  ``(key, order_col)``
    must be unique.
    """
    ordered = [F.col(key).asc_nulls_first(), F.col(order_col).asc_nulls_first()]
    shared_root(df.sparkSession)
    parted = df.repartitionByRange(*ordered).withColumn("_part", F.spark_partition_id()).checkpoint()
    heads = parted.groupBy("_part").agg(F.min(F.struct(F.col(key).alias("k"), F.col(order_col).alias("t"))).alias("_head"))
    following = heads.select("_part", F.lead("_head").over(Window.orderBy("_part")).alias("_next_head"))
    local = parted.withColumn(
        "_lead", F.lead(order_col).over(Window.partitionBy("_part", key).orderBy(order_col))
    )
    joined = local.join(following, "_part", "left")
    same = F.col("_next_head").isNotNull() & F.col(key).eqNullSafe(F.col("_next_head.k"))
    value = F.when(F.col("_lead").isNull() & same, F.col("_next_head.t")).otherwise(F.col("_lead"))
    return joined.select(*[F.col(c) for c in df.columns], value.alias(out_col))
