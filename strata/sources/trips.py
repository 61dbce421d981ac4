"""Taxi trip loads: raw monthly files to one typed trip table.

The original loader read each file in 100,000-row chunks on one machine and
inserted them one after another.  Here one scan covers all files: Spark splits
them across tasks, the casts run inside the scan's code-generated stage and
the append is a single job with no shuffle.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import parse_wallclock
from strata.functions.schemas import RAW_TRIPS, TRIP_HEADER_ALIASES, TYPED_TRIPS
from strata.sinks.tables import append_counted, create_table_if_missing
from strata.sources.csv_files import csv_reader, file_name

TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

def _typed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return parse_wallclock(c.cast("string"))
    if isinstance(dtype, T.IntegerType):
        # Whole numbers may arrive written as 1.0; go by way of double.
        return c.try_cast("double").cast("int")
    return c.try_cast(dtype)


def type_trips(raw: DataFrame, timestamp_columns: Sequence[str] = TIMESTAMP_COLUMNS) -> DataFrame:
    """Cast raw trip columns to the typed trip schema.

    Timestamps are parsed as zone-free wall-clock time (bad text gives NULL),
    ``passenger_count`` becomes an integer and every other column keeps its
    value.  Columns a file lacks come out as typed NULLs.  No row is dropped.
    """
    present = set(raw.columns)
    cols = []
    for f in TYPED_TRIPS.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.name in timestamp_columns:
            cols.append(parse_wallclock(F.col(f.name).cast("string")).alias(f.name))
        elif raw.schema[f.name].dataType == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(_typed(F.col(f.name), f.dataType).alias(f.name))
    return raw.select(*cols)


def read_raw_trips(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read raw trip extracts (Parquet) with the declared raw schema."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(RAW_TRIPS).parquet(*paths)


def typed_trips(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw trip extracts read and typed in one pass, ready for reports."""
    return type_trips(read_raw_trips(spark, paths))


def load_trips(
    spark: SparkSession, raw: DataFrame, target: str, max_records_per_file: int | None = 5_000_000
) -> dict[str, int]:
    """Append typed trips to the table at ``target``, creating it if missing.

    ``raw`` must carry ``source_file``.  The rows of every file are appended in
    one job, which reads the input once.  Returns ``{source_file: rows}`` as
    written by this load.
    """
    create_table_if_missing(spark, target, TYPED_TRIPS)
    return append_counted(type_trips(raw), target, "source_file", max_records_per_file)


# --- CSV files whose headers differ from the table ---------------------------


def target_name(header: str) -> str:
    """Map a raw trip-file header to the table's column name, ignoring case."""
    low = header.strip().lower()
    return TRIP_HEADER_ALIASES.get(low, low)


def header_lines(spark: SparkSession, files: Sequence[str], parallel: int = 16) -> dict[str, str]:
    """The first line of every file.

    Each file is read with ``limit(1)``, which is served from the file's
    first split and stops after one line, so only the head of each file is
    read however large it is; up to ``parallel`` of these small jobs run at
    once.  An empty file has no entry.
    """

    def first_line(path: str) -> tuple[str, str | None]:
        row = spark.read.text(path).limit(1).collect()
        return path, (row[0][0] if row else None)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(files)))) as pool:
        results = list(pool.map(first_line, files))
    return {path: line for path, line in results if line is not None}


def raw_trip_csvs_by_name(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read trip CSV files whose headers and column order differ, by name
    (values still text).

    Files are grouped by their header line (only the first line of each file
    is read for that); each layout is scanned once as text, renamed to the table's names,
    and the layouts are combined with ``unionByName`` (a column missing from a layout becomes NULL).  The file's
    base name becomes ``source_file`` unless the file carries one.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, header in header_lines(spark, files).items():
        names = tuple(next(csv.reader([header])))
        layouts.setdefault(names, []).append(path)
    parts = []
    for header, paths in layouts.items():
        schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
        df = csv_reader(spark, header=True).schema(schema).load(paths)
        renamed = [F.col(f"`{h}`").alias(target_name(h)) for h in header]
        if "source_file" not in {target_name(h) for h in header}:
            renamed.append(file_name().alias("source_file"))
        parts.append(df.select(*renamed))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    return combined


def read_trip_csvs_by_name(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Trip CSV files mapped by header name and typed (see
    ``raw_trip_csvs_by_name``)."""
    return type_trips(raw_trip_csvs_by_name(spark, files))


def load_trip_csv_files(spark: SparkSession, files: Sequence[str], target: str) -> dict[str, int]:
    """Load raw monthly trip CSV files into the typed trip table at
    ``target`` (created if missing): columns mapped by header name, one
    parallel scan and one append."""
    return load_trips(spark, raw_trip_csvs_by_name(spark, files), target)
