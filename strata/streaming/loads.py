"""Streaming trip loads, running daily counts and latest booking status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import truncate_day
from strata.functions.schemas import RAW_TRIPS, TYPED_TRIPS, all_strings
from strata.operators.upsert import merge_latest
from strata.sinks.tables import commit, current
from strata.sources.csv_files import file_name
from strata.sources.trips import type_trips

DEFAULT_FILES_PER_BATCH = 1


def _file_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def stream_trip_load(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Load raw trip files from ``landing`` into the typed table ``target``.

    The Parquet file sink commits each micro-batch exactly once through its
    metadata log, so a restart neither loses nor repeats rows.
    """
    typed = type_trips(_file_stream(spark, landing, RAW_TRIPS, files_per_batch))
    q = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target)
    )
    q.awaitTermination()
    return spark.read.parquet(target)


def stream_csv_trip_load(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Load trip CSV files (a header line, columns in the table's order) from
    the folder ``landing`` into the typed table ``target`` until none is left.

    Fields are read as text and typed like every trip load, so a malformed
    value never ends the stream; a short line gets NULL for what it lacks.
    ``source_file`` is the file's name.  The checkpoint keeps which files are
    done, and the file sink lists each batch once: a load that stops at any
    point goes on where it was, and files dropped later come with the next run.
    """
    fields = all_strings(T.StructType([f for f in RAW_TRIPS.fields if f.name != "source_file"]))
    lines = (
        spark.readStream.schema(fields).options(header=True, escape='"', mode="PERMISSIVE")
        .option("maxFilesPerTrigger", files_per_batch).csv(landing)
    )
    typed = type_trips(lines.withColumn("source_file", file_name()))
    query = (
        typed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start(target)
    )
    query.awaitTermination()
    return spark.read.schema(TYPED_TRIPS).parquet(target)


def stream_daily_counts(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Keep trips per pickup day up to date as trip files arrive.

    The running counts live in the stream's state store (one row per day, no
    watermark, so no late row is dropped); after each micro-batch the full
    result is committed as the next version of ``target``.
    """
    raw = _file_stream(spark, landing, RAW_TRIPS, files_per_batch)
    days = (
        type_trips(raw)
        .filter(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(truncate_day("tpep_pickup_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        commit(batch, target)

    q = (
        days.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current(spark, target)


BOOKING_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("booking_date", T.TimestampNTZType()),
        T.StructField("nights_booked", T.LongType()),
        T.StructField("booking_amount", T.DecimalType(18, 2)),
        T.StructField("cleaning_fee", T.DecimalType(18, 2)),
        T.StructField("service_fee", T.DecimalType(18, 2)),
        T.StructField("booking_status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrival_index", T.LongType()),
    ]
)


def stream_latest_bookings(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    schema: T.StructType = BOOKING_STREAM_SCHEMA,
) -> DataFrame:
    """Keep the latest row per booking as booking files stream in.

    Each micro-batch is merged into the stored table: latest ``created_at``
    (NULL lowest), then later ``source_file``, then later position in the
    file (``arrival_index``).  The pick depends only on those values, so a
    late file or a replayed batch cannot replace a newer row.
    """
    order = [F.col("created_at"), F.col("source_file"), F.col("arrival_index")]

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = current(spark, target)
        commit(merge_latest(stored, batch, "booking_id", order), target)

    q = (
        _file_stream(spark, landing, schema, files_per_batch)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current(spark, target)
