"""Bulk loads of dropped CSV files into typed staging tables.

A stage is a base location plus reader options.  ``load_staged_files`` reads
the named files in one scan (lines with too few or too many fields are
accepted), records each row's file and appends to the target; files already
in the target are skipped unless a reload is forced.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.schemas import with_source_file
from strata.sinks.deliveries import REPORT, DeliveredFiles
from strata.sinks.tables import append_counted, create_table_if_missing, empty_frame
from strata.sources.csv_files import read_csv_ragged


@dataclass(frozen=True)
class Stage:
    """Where dropped files live and how to parse them."""

    url: str
    header: bool = True
    sep: str = ","
    quote: str = '"'
    escape: str = '"'

    def path(self, name: str) -> str:
        return f"{self.url.rstrip('/')}/{name}"


def read_staged(spark: SparkSession, stage: Stage, files: Sequence[str], schema: T.StructType, **options) -> DataFrame:
    """The named files of ``stage`` with ``source_file``, each row's file within
    the stage, in one scan."""
    rows = read_csv_ragged(
        spark, [stage.path(f) for f in files], schema, header=stage.header, sep=stage.sep, quote=stage.quote,
        escape=stage.escape, **options,
    )
    folder = re.sub(r"^\w+:(//[^/]*)?", "", stage.url.rstrip("/"))
    name = F.regexp_extract("_file_path", rf"^.*?\Q{folder}\E/+(.*)$", 1)
    return rows.withColumn("source_file", name).drop("_file_path")


def loaded_files(spark: SparkSession, target: str) -> set[str]:
    """Files in ``target``.  The table itself is the load log, so a stopped load
    can't leave the two apart."""
    return {r[0] for r in spark.read.parquet(target).select("source_file").distinct().collect()}  # one row per file


def load_staged_files(
    spark: SparkSession,
    stage: Stage,
    files: Sequence[str],
    target: str,
    schema: T.StructType,
    force: bool = False,
    strict: bool = False,
) -> dict[str, int]:
    """Load the named files of ``stage`` into the typed table at ``target``.

    The table is created with ``schema`` plus ``source_file`` (the file's path
    within the stage) if missing.  All new files are read in one scan and
    appended in one job.  A value that doesn't fit its type becomes NULL, or
    fails the whole load with ``strict``.  Returns ``{file: rows}`` for the
    files loaded by this call.
    """
    create_table_if_missing(spark, target, with_source_file(schema))
    before = set() if force else loaded_files(spark, target)
    todo = [f for f in files if f not in before]
    if not todo:
        return {}
    counts = append_counted(read_staged(spark, stage, todo, schema, strict=strict), target, "source_file")
    return {f: counts.get(f, 0) for f in todo}


def load_checked_files(
    spark: SparkSession, stage: Stage, files: Sequence[str], target: DeliveredFiles, schema: T.StructType
) -> DataFrame:
    """Load each of the named files completely or not at all.

    All new files are read and written in one pass.  A file with a value that
    doesn't fit its type is rejected: ``target`` gets nothing of it, and it is
    tried again by the next load.  Returns one row per new file (see
    ``DeliveredFiles.deliver``); files already loaded are left out.
    """
    loaded = target.file_names()
    todo = [f for f in files if f not in loaded]
    if not todo:
        return empty_frame(spark, REPORT)
    rows = read_staged(spark, stage, todo, schema, flag_bad=True)
    return target.deliver(rows, todo, F.col("_bad"))
