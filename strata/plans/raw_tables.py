"""Raw tables created from their data's own schema, and how fast trips load."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.schemas import TYPED_TRIPS
from strata.sinks.tables import append, create_table_from_frame, create_table_if_missing, small_frame
from strata.sources.trips import read_trip_csvs_by_name
from strata.workspace import run_dir, table_path

RAW_TABLES = ("zones", "hosts", "listings", "bookings", "trips", "matches", "job_postings", "zipcodes")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: its place, type, the table's rows and
    its NULLs, all counted in one pass."""
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(table.columns)])
    columns = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("rows_stored"),
            (F.col("_rows") - F.col(f"_{i}")).alias("nulls_stored"),
        )
        for i, f in enumerate(table.schema.fields)
    ]
    return counts.select(F.inline(F.array(*columns)))


def load_raw_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Create (replacing) an empty table shaped like ``rows``, then append them."""
    create_table_from_frame(spark, rows, path)
    append(rows, path)
    return spark.read.parquet(path)


def run_raw_tables_from_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every raw table and profile the stored columns."""
    root = run_dir(spark, "raw_tables")
    result = None
    for name in RAW_TABLES:
        stored = load_raw_table(spark, spark.read.parquet(table_path(sf_dir, name)), f"{root}/{name}")
        profile = column_profile(stored, name)
        result = profile if result is None else result.unionByName(profile)
    return result


SPEED_HISTORY = T.StructType(
    [
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("cores", T.IntegerType()),
        T.StructField("rows_per_second_per_core", T.DoubleType()),
    ]
)


def timed_trip_load(spark: SparkSession, files: Sequence[str], target: str, history: str) -> DataFrame:
    """Load trip CSV files into the new typed table ``target``, time it, and add
    the figures to the table at ``history``.  Returns this load's figures."""
    create_table_if_missing(spark, target, TYPED_TRIPS)
    started, clock = dt.datetime.now(), time.perf_counter()
    append(read_trip_csvs_by_name(spark, files), target)
    seconds = time.perf_counter() - clock
    rows, cores = spark.read.parquet(target).count(), spark.sparkContext.defaultParallelism
    figures = small_frame(spark, [(started.isoformat(sep=" "), rows, seconds, cores, rows / seconds / cores)], SPEED_HISTORY)
    figures.write.mode("append").parquet(history)
    return figures.drop("started_at")
