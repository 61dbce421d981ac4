"""Readers and writers on small files written by the tests (made-up rows)."""

import os

import pytest
from pyspark.sql import types as T

from strata.functions.schemas import HOSTS
from strata.sources.staged import Stage, load_staged_files
from strata.sources.trips import read_trip_csvs_by_name


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_staged_load_skips_loaded_files(spark, tmp_path):
    stage = Stage(str(tmp_path / "stage"))
    _write(stage.path("hosts_a.csv"), "host_id,host_name\n1,A\n2,B\n")
    _write(stage.path("hosts_b.csv"), "host_id,host_name\n3,C\n")
    target = str(tmp_path / "hosts")
    first = load_staged_files(spark, stage, ["hosts_a.csv", "hosts_b.csv"], target, HOSTS)
    assert first == {"hosts_a.csv": 2, "hosts_b.csv": 1}
    assert load_staged_files(spark, stage, ["hosts_a.csv", "hosts_b.csv"], target, HOSTS) == {}
    load_staged_files(spark, stage, ["hosts_b.csv"], target, HOSTS, force=True)
    assert spark.read.parquet(target).count() == 4


def test_staged_load_tells_folders_apart_and_survives_a_stop(spark, tmp_path):
    stage = Stage(str(tmp_path / "stage"))
    _write(stage.path("a/hosts.csv"), "host_id,host_name\n1,A\n")
    _write(stage.path("b/hosts.csv"), "host_id,host_name\n2,B\n")
    target = str(tmp_path / "hosts")
    assert load_staged_files(spark, stage, ["a/hosts.csv"], target, HOSTS) == {"a/hosts.csv": 1}
    # Nothing but the table is written, so a run stopped right after it repeats nothing.
    assert load_staged_files(spark, stage, ["a/hosts.csv", "b/hosts.csv"], target, HOSTS) == {"b/hosts.csv": 1}
    assert sorted(r["source_file"] for r in spark.read.parquet(target).collect()) == ["a/hosts.csv", "b/hosts.csv"]


def test_strict_staged_load_rejects_a_bad_value(spark, tmp_path):
    stage = Stage(str(tmp_path / "stage"))
    _write(stage.path("bad.csv"), "host_id,host_name\n1,A\nsix,B\n")
    target = str(tmp_path / "hosts")
    with pytest.raises(Exception, match="six"):
        load_staged_files(spark, stage, ["bad.csv"], target, HOSTS, strict=True)
    assert spark.read.parquet(target).count() == 0
    assert load_staged_files(spark, stage, ["bad.csv"], target, HOSTS) == {"bad.csv": 2}


def test_trip_csvs_map_headers_by_name(spark, tmp_path):
    a = str(tmp_path / "trips_a.csv")
    b = str(tmp_path / "trips_b.csv")
    _write(a, "VendorID,tpep_pickup_datetime,PULocationID,passenger_count\n2,2024-01-01 00:00:01,5,1.0\n")
    _write(b, "pulocationid,VENDORID,tpep_dropoff_datetime,tpep_pickup_datetime\n7,1,2024-01-02 00:10:00,bad\n")
    rows = read_trip_csvs_by_name(spark, [a, b]).orderBy("source_file").collect()
    assert (rows[0]["vendor_id"], rows[0]["pu_location_id"], rows[0]["passenger_count"]) == (2, 5, 1)
    assert rows[0]["tpep_dropoff_datetime"] is None and rows[0]["source_file"] == "trips_a.csv"
    assert (rows[1]["vendor_id"], rows[1]["pu_location_id"], rows[1]["tpep_pickup_datetime"]) == (1, 7, None)


def test_quoted_lookup_keeps_text_tokens(spark, tmp_path):
    from strata.sources.lookup import read_zone_lookup

    p = str(tmp_path / "zones.csv")
    _write(
        p,
        '"LocationID","Borough","Zone","service_zone"\n'
        '1,"North","Heron Quay","Ferry"\n'
        '17,"Harbour","N/A",\n'
        '18,"South","",""\n',
    )
    rows = {r["location_id"]: r for r in read_zone_lookup(spark, p).collect()}
    assert rows[17]["zone"] == "N/A" and rows[17]["service_zone"] is None
    # With an empty NULL token a quoted empty field also reads as NULL; files
    # that must keep empty text apart from NULL are written with a NULL token
    # (see the round-trip test above).
    assert rows[18]["zone"] is None


def test_clustered_layout_splits_dates_and_orders_zones(spark, sf0001, tmp_path, capsys):
    from strata.plans.taxi import CLUSTERED_SCHEMA, trips_of, write_clustered_trips

    out = str(tmp_path / "clustered")
    trips = trips_of(spark, sf0001)
    write_clustered_trips(trips, out, partitions=4)
    folders = [d for d in os.listdir(out) if d.startswith("pickup_date=")]
    assert len(folders) == trips.select(trips["tpep_pickup_datetime"].cast("date")).distinct().count()
    back = spark.read.schema(CLUSTERED_SCHEMA).parquet(out)
    assert back.count() == trips.count()
    one_day = back.filter("pickup_date = date'2024-03-10'")
    capsys.readouterr()
    one_day.explain()
    assert "PartitionFilters: [isnotnull(pickup_date" in capsys.readouterr().out
