"""Models: named queries kept as a table, a view or left lazy, plus the
declarative ``unique`` / ``not_null`` tests run on them.

A model is a function returning a DataFrame.  ``materialize`` stores it as a
table (Parquet at a path) or exposes it as a view; a model that reads another
model just calls it, so Catalyst sees one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strata.operators.quality import null_rows, repeated_values


def literal_rows(spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]) -> DataFrame:
    """A table from literal rows, column types inferred (Python ints become
    bigint, strings string)."""
    return spark.createDataFrame(list(rows), list(columns))


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Keep a model as a ``table`` (written to ``path``), a ``view`` (named,
    evaluated on each read) or ``ephemeral`` (returned lazily)."""
    if kind == "table":
        if path is None:
            raise ValueError("a table model needs a path")
        df.write.mode("overwrite").parquet(path)
        stored = df.sparkSession.read.parquet(path)
        stored.createOrReplaceTempView(name)
        return stored
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    return df


def column_test_failures(df: DataFrame, column: str) -> dict[str, int]:
    """Failures of the ``unique`` and ``not_null`` tests on one column."""
    return {
        "unique": repeated_values(df, column).count(),
        "not_null": null_rows(df, column).count(),
    }
