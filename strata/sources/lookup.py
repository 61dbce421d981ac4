"""Static lookup files loaded as dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.schemas import ZONES
from strata.sources.csv_files import read_csv_declared


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the quoted zone lookup CSV with its declared schema.

    Quoted text such as "N/A" or "Unknown" stays text; only an unquoted empty
    field is NULL.
    """
    return read_csv_declared(spark, path, ZONES, header=True, quote='"', escape='"')


def load_zone_lookup(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the zone lookup as a small table (one file) and return it."""
    read_zone_lookup(spark, path).coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
