"""Data-quality checks.  Each returns the offending rows (or keys); an empty
result means the check passes.  All are single aggregates or anti-joins, so
they scale with the table and never collect rows to the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def repeated_values(df: DataFrame, column: str, count_col: str = "rows") -> DataFrame:
    """Non-NULL values of ``column`` on two or more rows, with their row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def primary_key_breaks(df: DataFrame, keys: str | Sequence[str], count_col: str = "rows") -> DataFrame:
    """Key values that are NULL (one row for all NULLs) or on several rows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return counted.filter(any_null | (F.col(count_col) > 1))


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent key.

    Adaptive execution broadcasts the parent's keys when they are small and
    otherwise shuffles both sides on the key; with stored tables it also splits
    child keys that hold many rows.
    """
    pk = pk or fk
    parent_keys = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull())
    return child.filter(F.col(fk).isNotNull()).join(
        parent_keys, F.col(fk) == F.col("_pk"), "left_anti"
    )


def broken_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition does not hold, in the order of
    ``rules`` (see ``rule_breaks``)."""
    names = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def rule_breaks(df: DataFrame, rules: Sequence[tuple[str, Column]], column: str = "broken") -> DataFrame:
    """Rows breaking at least one rule, with the names of the broken rules.

    ``rules`` lists (name, condition that must hold) in report order; a NULL
    condition counts as broken.  Rows are first filtered on "some rule
    fails", so the list of names is built only for the (few) failing rows.
    """
    kept = [F.coalesce(ok, F.lit(False)) for _, ok in rules]
    all_kept = kept[0]
    for k in kept[1:]:
        all_kept = all_kept & k
    return df.filter(~all_kept).withColumn(column, broken_rules(rules))
