"""Keyed tables that change by small deltas.

A batch is stored as it is, beside the table; the newest row of each key is
picked when the table is read.  So a batch costs as much as its own rows,
however large the table has grown.  Now and then the deltas are folded into a
new base, which keeps reads fast.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators.latest import latest_per_key
from strata.sinks.tables import hadoop_folder, table_exists


class DeltaTable:
    """The table at ``root``: one row per ``key``, the greatest by ``order``.

    The pick depends only on those values, so batches may come in any order and
    a batch that comes again changes nothing.  A batch is one folder, named
    ``<number>-<base or delta>-<label>``, and counts once Spark has marked it as
    complete: storing it is a single job.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order: Sequence[str]):
        self.spark, self.root, self.key, self.order = spark, root, key, list(order)
        names = []
        if table_exists(spark, root):
            folder, store = hadoop_folder(spark, root)
            names = sorted(entry.getPath().getName() for entry in store.listStatus(folder))
        self._next = 1 + max((int(n.partition("-")[0]) for n in names), default=0)
        self._names = [n for n in names if table_exists(spark, f"{root}/{n}/_SUCCESS")]
        self._own: set[str] = set()
        self._schema: T.StructType | None = None

    @property
    def labels(self) -> set[str]:
        """Labels of all batches ever stored."""
        return {unquote(n.split("-", 2)[2]) for n in self._names} - {""}

    @property
    def parts(self) -> list[str]:
        """Folders that hold the table now: the newest base and what followed."""
        start = max((i for i, n in enumerate(self._names) if n.split("-")[1] == "base"), default=0)
        return [f"{self.root}/{n}" for n in self._names[start:]]

    def stored_rows(self) -> DataFrame | None:
        """Every stored row of the present parts, older ones of a key included."""
        if not self.parts:
            return None
        if self._schema is None:
            self._schema = self.spark.read.parquet(self.parts[-1]).schema
        return self.spark.read.schema(self._schema).parquet(*self.parts)

    def read(self) -> DataFrame | None:
        """The table; None before the first batch."""
        rows = self.stored_rows()
        return None if rows is None else latest_per_key(rows, self.key, self.order)

    def _write(self, rows: DataFrame, kind: str, label: str) -> None:
        name = f"{self._next:08d}-{kind}-{quote(label, safe='')}"
        self._next += 1
        rows.write.parquet(f"{self.root}/{name}")
        self._names.append(name)
        self._own.add(name)
        self._schema = self._schema or rows.schema

    def add(self, rows: DataFrame, label: str = "") -> None:
        """Store a batch.  All batches have the same columns."""
        self._write(rows, "delta", label)

    def compact(self) -> None:
        """Fold all parts into a new base.

        The rows of parts that this object wrote are then removed; those of
        earlier runs stay, as other readers may still use them.
        """
        old = [p.rpartition("/")[2] for p in self.parts]
        if len(old) < 2:
            return
        self._write(self.read(), "base", "")
        for name in self._own.intersection(old):
            folder, store = hadoop_folder(self.spark, f"{self.root}/{name}")
            for entry in store.listStatus(folder):
                if entry.getPath().getName() != "_SUCCESS":  # the batch stays known as stored
                    store.delete(entry.getPath(), False)
        self._own.difference_update(old)
