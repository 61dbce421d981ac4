"""Streaming loads stop when input runs out and resume without duplicates."""

from pyspark.sql import functions as F

from strata.functions.schemas import RAW_TRIPS
from strata.plans.taxi import daily_counts
from strata.sources.trips import type_trips
from strata.streaming.loads import stream_daily_counts, stream_trip_load


def _drop(spark, trips, landing, files):
    for name in files:
        part = trips.filter(F.col("source_file") == name)
        part.coalesce(1).write.mode("append").parquet(f"{landing}/source_file={name}")


def test_restart_adds_each_row_once(spark, sf0001, tmp_path):
    trips = spark.read.schema(RAW_TRIPS).parquet(f"{sf0001}/trips.parquet")
    names = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _drop(spark, trips.drop("source_file"), landing, names[:2])
    stream_trip_load(spark, landing, target, ckpt)
    _drop(spark, trips.drop("source_file"), landing, names[2:])
    stream_trip_load(spark, landing, target, ckpt)
    out = stream_trip_load(spark, landing, target, ckpt)
    expected = type_trips(trips)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_stream_counts_equal_batch_counts(spark, sf0001, tmp_path):
    trips = spark.read.schema(RAW_TRIPS).parquet(f"{sf0001}/trips.parquet")
    names = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    landing = str(tmp_path / "in")
    _drop(spark, trips.drop("source_file"), landing, names)
    got = stream_daily_counts(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), files_per_batch=2)
    expected = daily_counts(type_trips(trips), k=10_000)
    assert sorted(got.collect()) == sorted(expected.collect())
