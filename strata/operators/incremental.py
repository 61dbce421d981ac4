"""Incremental loads by high-water mark.

``append_newer`` is one incremental run: it reads the target's stored mark,
appends only rows strictly later than it and stores the new mark.
``replay_batches`` computes the same table for a whole ordered sequence of
batches in one pass: the mark before batch k is the running maximum of the
per-batch maxima of batches 1..k-1, a small per-batch table, so no batch loop
and no driver-side iteration over data is needed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import wallclock_literal
from strata.sinks.tables import append, table_exists


def _mark_path(target: str) -> str:
    return f"{target}_mark"


def stored_mark(spark: SparkSession, target: str, ts: str | None = "created_at"):
    """The high-water mark of ``target``; None when the target is new.

    The mark is the greater of the recorded mark and the newest ``ts`` in the
    target itself, so a run that appended rows but died before recording its
    mark cannot make the next run append them again.
    """
    marks = []
    path = _mark_path(target)
    if table_exists(spark, path):
        # The newest entry counts, not the greatest: a refresh may lower the mark.
        marks.append(spark.read.parquet(path).agg(F.max(F.struct("entry", "mark"))["mark"].alias("m")).first()["m"])
    if ts is not None and table_exists(spark, target) and ts in spark.read.parquet(target).columns:
        marks.append(spark.read.parquet(target).agg(F.max(ts).alias("m")).collect()[0]["m"])
    marks = [m for m in marks if m is not None]
    return max(marks) if marks else None


def store_mark(spark: SparkSession, target: str, mark, dtype: T.DataType) -> None:
    """Record ``mark`` as the target's high-water mark (append-only log)."""
    path = _mark_path(target)
    last = spark.read.parquet(path).agg(F.max("entry")).first()[0] if table_exists(spark, path) else 0
    value = F.lit(None) if mark is None else wallclock_literal(mark)
    row = spark.range(0, 1, 1, 1).select(F.lit(last + 1).cast("long").alias("entry"), value.cast(dtype).alias("mark"))
    row.write.mode("append").parquet(path)


def has_rows(spark: SparkSession, target: str) -> bool:
    return table_exists(spark, target) and not spark.read.parquet(target).isEmpty()


def newer_than(df: DataFrame, ts: str, mark) -> DataFrame:
    """Rows strictly later than ``mark``; every row when there is no mark."""
    if mark is None:
        return df
    return df.filter(F.col(ts) > wallclock_literal(mark))


def append_newer(spark: SparkSession, batch: DataFrame, target: str, ts: str = "created_at") -> int:
    """One incremental run: append rows of ``batch`` later than the target's
    mark, then advance the mark.  Returns the number of rows appended.

    Rows on the mark, earlier (late) rows and rows without a timestamp are
    left for a full refresh to pick up.
    """
    mark = stored_mark(spark, target, ts)
    if mark is None and has_rows(spark, target):  # only rows without a time so far
        batch = batch.filter(F.col(ts).isNotNull())
    count, newest = append_observed(newer_than(batch, ts, mark), target, ts)
    if newest is not None and (mark is None or newest > mark):
        store_mark(spark, target, newest, batch.schema[ts].dataType)
    return count


def append_observed(rows: DataFrame, target: str, ts: str = "created_at") -> tuple[int, object]:
    """Append ``rows`` to ``target`` and return (rows appended, newest
    ``ts``), both observed while the append runs -- one pass, no cache."""
    obs = Observation(f"append_{uuid.uuid4().hex[:8]}")
    append(rows.observe(obs, F.count(F.lit(1)).alias("n"), F.max(ts).alias("m")), target)
    got = obs.get
    return int(got["n"] or 0), got["m"]


def replay_batches(
    df: DataFrame,
    batch_col: str = "source_file",
    ts: str = "created_at",
    initial_mark=None,
    started: bool = False,
) -> DataFrame:
    """The rows an ordered sequence of ``append_newer`` runs would keep.

    Batches are the distinct ``batch_col`` values in ascending order.  The
    first batch (no mark yet) is kept whole; a later batch keeps rows strictly
    later than the greatest timestamp kept so far.  Because kept rows of a
    batch are all later than the previous mark, that greatest timestamp is the
    running maximum of the per-batch maxima.  ``initial_mark`` is the mark
    stored by earlier runs, if any; ``started`` tells that they left rows.
    """
    per_batch = df.groupBy(batch_col).agg(F.max(ts).alias("_batch_max"))
    before = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    running = F.max("_batch_max").over(before)
    if initial_mark is not None:
        running = F.greatest(running, wallclock_literal(initial_mark))
    first = (F.row_number().over(Window.orderBy(batch_col)) == 1) & F.lit(initial_mark is None and not started)
    marks = per_batch.select(F.col(batch_col).alias("_batch"), running.alias("_mark"), first.alias("_first"))
    joined = df.join(marks, F.col(batch_col).eqNullSafe(F.col("_batch")))
    newer = F.col(ts).isNotNull() & (F.col("_mark").isNull() | (F.col(ts) > F.col("_mark")))
    kept = joined.filter(F.col("_first") | newer)
    return kept.select(*df.columns)
