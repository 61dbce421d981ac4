"""Tables that change by deltas, deliveries and streams, and joins over time.

All rows, files and values here are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.functions.schemas import BOOKINGS, RAW_TRIPS, TYPED_TRIPS, with_source_file
from strata.operators.as_of import as_of_join
from strata.operators.ordering import running_sum
from strata.plans import jobs_dashboard, raw_tables, rental, rental_changes, taxi_checks, taxi_warehouse
from strata.sinks.deliveries import DeliveredFiles
from strata.sinks.deltas import DeltaTable
from strata.sinks.tables import current
from strata.sources.staged import Stage, load_checked_files, load_staged_files
from strata.streaming.loads import stream_csv_trip_load
from tests.oracle import duck, rows_of_duck, rows_of_spark, same_rows


def at(minutes):
    return dt.datetime(2024, 3, 10) + dt.timedelta(minutes=minutes)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (taxi_warehouse.run_taxi_warehouse_build, taxi_warehouse.TAXI_WAREHOUSE_BUILD_SQL),
    (taxi_warehouse.run_taxi_fleet_in_use, taxi_warehouse.TAXI_FLEET_IN_USE_SQL),
    (rental_changes.run_rental_bookings_as_of, rental_changes.RENTAL_BOOKINGS_AS_OF_SQL),
    (rental_changes.run_silver_bookings_changes, rental_changes.SILVER_BOOKINGS_CHANGES_SQL),
    (rental_changes.run_rental_revenue_bridge, rental_changes.RENTAL_REVENUE_BRIDGE_SQL),
    (rental_changes.run_rental_drop_file_report, rental_changes.RENTAL_DROP_FILE_REPORT_SQL),
    (jobs_dashboard.run_jobs_dashboard_build, jobs_dashboard.JOBS_DASHBOARD_BUILD_SQL),
    (taxi_checks.run_taxi_trip_outliers, taxi_checks.TAXI_TRIP_OUTLIERS_SQL),
])
def test_report_matches_reference_sql(spark, sf001, folder, job, sql):
    sf_dir = sf001.replace("sf0.01", folder)
    ok, message = same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck(sf_dir), sql))
    assert ok, message


def test_delta_table_keeps_the_newest_rows(spark, tmp_path):
    root, schema = str(tmp_path / "t"), "k string, n int, v string"
    table = DeltaTable(spark, root, "k", ["n"])
    assert table.read() is None
    for label, rows in {"a b%": [("x", 1, "old"), (None, 1, "no key")], "c": [("x", 3, "new"), ("y", None, "first")], "d": [("x", 2, "late")]}.items():
        table.add(spark.createDataFrame(rows, schema), label)
    expected = rows_of(spark.createDataFrame([("x", 3, "new"), (None, 1, "no key"), ("y", None, "first")], schema))
    assert rows_of(table.read()) == expected
    table.compact()
    assert len(table.parts) == 1 and rows_of(table.read()) == expected
    again = DeltaTable(spark, root, "k", ["n"])
    again.add(spark.createDataFrame([("x", 1, "old")], schema), "a b%")  # a replay
    assert rows_of(again.read()) == expected and again.labels == {"a b%", "c", "d"}
    (tmp_path / "t" / "00000009-delta-broken").mkdir()  # a batch that broke off
    assert rows_of(DeltaTable(spark, root, "k", ["n"]).read()) == expected


def test_booking_upserts_file_by_file(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(rental, "MAX_DELTAS", 3)
    staging = rental.staging_of(spark, sf0001, "bookings")
    names = rental.batch_names(staging)[:8]
    few, root = staging.filter(F.col("source_file").isin(names)), str(tmp_path / "silver")
    rental.replay_booking_upserts(spark, few.filter(F.col("source_file") != names[2]), root)
    result = rental.replay_booking_upserts(spark, few, root)  # the missing file comes late
    assert rows_of(result) == rows_of(rental.silver(few, "bookings").select(*result.columns))


def test_merging_booking_files_again_changes_nothing(spark, sf0001, tmp_path):
    staging = rental.staging_of(spark, sf0001, "bookings")
    middle = rental.batch_names(staging)[90]
    early, late = staging.filter(F.col("source_file") <= middle), staging.filter(F.col("source_file") > middle)
    table = rental_changes.booking_table(spark, str(tmp_path / "a"))
    parts = [rental_changes.merge_booking_files(rows, table) for rows in (early, late)]
    whole = rental_changes.merge_booking_files(staging, rental_changes.booking_table(spark, str(tmp_path / "b")))
    assert rows_of(parts[0].unionByName(parts[1])) == rows_of(whole)
    assert rental_changes.merge_booking_files(early, table).count() == 0
    silver = rental.silver(staging, "bookings")
    assert rows_of(table.read().select(*silver.columns)) == rows_of(silver)


def test_as_of_join_equals_brute_force(spark):
    rng = random.Random(3)
    # One key has most rows, so its rows lie in several partitions.
    keys = [1] * 12 + [2, 3, None]
    versions = {(rng.choice([1, 1, 2, 4]), at(rng.randrange(500))): rng.choice(["a", "b", None]) for _ in range(60)}
    rows = [(i, rng.choice(keys), at(rng.randrange(-50, 600)) if i % 9 else None) for i in range(500)]
    found = as_of_join(
        spark.createDataFrame(rows, "id int, k int, t timestamp_ntz"),
        spark.createDataFrame([(k, t, v, str(t)) for (k, t), v in versions.items()], "k int, valid_from timestamp_ntz, v string, w string"),
        "k", "t", ["v", "w"],
    )
    expected = []
    for i, k, t in rows:
        valid = max((u for other, u in versions if other == k and t and u <= t), default=None)
        expected.append((i, k, t, versions[(k, valid)] if valid else None, str(valid) if valid else None))
    assert rows_of(found) == sorted(expected, key=str)


def test_running_sum(spark):
    values = {i * 7 % 1000: i % 5 - 2 for i in range(1000)}
    found = running_sum(spark.createDataFrame(list(values.items()), "t int, n int"), "t", "n", "total")
    total, expected = 0, []
    for t in sorted(values):
        total += values[t]
        expected.append((t, values[t], total))
    assert sorted(map(tuple, found.collect())) == expected


def test_fleet_equals_brute_force(spark):
    rng = random.Random(5)
    trips = [(at(a), at(a + rng.choice([0, 1, 7, 60, 3000, -5])), n % 40, f"f{n % 2}") for n in range(200) for a in [rng.choice([60, 119, 120, rng.randrange(900)])]]
    trips += [trips[0], trips[0][:3] + ("another file",), (None, at(1), 1, "f"), (at(1), None, 1, "f")]
    found = taxi_warehouse.fleet_in_use(
        spark.createDataFrame(trips, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, n int, source_file string")
    )
    known = {t[:3] for t in trips if t[0] and t[1] and t[1] > t[0]}
    expected = []
    for hour in sorted({a.replace(minute=0) for a, *_ in known}):
        moments = [hour + dt.timedelta(minutes=m) for m in range(60)]
        peak = max(sum(a <= m < b for a, b, _ in known) for m in moments)
        expected.append((hour, sum(a.replace(minute=0) == hour for a, *_ in known), peak))
    assert sorted(map(tuple, found.collect())) == expected


def test_delivered_file_is_replaced_alone(spark, tmp_path):
    schema = spark.createDataFrame([], "n int, source_file string").schema
    table = DeliveredFiles(spark, str(tmp_path), schema)
    assert table.read().count() == 0
    table.deliver(spark.createDataFrame([(1, "a b.csv"), (1, "a b.csv"), (2, "2024"), (3, "c")], schema))
    kept = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    for _ in range(2):
        table.deliver(spark.createDataFrame([(1, "a b.csv"), (None, "a b.csv")], schema), ["c"])
        assert rows_of(table.read()) == [(1, "a b.csv"), (2, "2024"), (None, "a b.csv")]
    assert all(p.stat().st_mtime_ns == time for p, time in kept.items())
    report = table.deliver(spark.createDataFrame([(7, "2024"), (8, "c")], schema), bad=F.col("n") == 7)
    assert rows_of(report) == [("2024", 1, 1, "rejected", 0), ("c", 1, 0, "loaded", 1)]
    assert rows_of(table.read()) == [(1, "a b.csv"), (2, "2024"), (8, "c"), (None, "a b.csv")]


HEADER = ",".join(BOOKINGS.names) + "\n"


def test_checked_load_takes_files_whole(spark, tmp_path):
    stage, schema = tmp_path / "my stage", with_source_file(BOOKINGS)
    stage.mkdir()
    good = "BK1,1,2024-01-01 00:00:00,2,10.00,,,ok,2024-01-01 00:00:00\nBK1,1\n"
    (stage / "good é.csv").write_text(HEADER + good)
    (stage / "bad.csv").write_text(HEADER + "BK2,1,,n/a\nBK3,1,,3\n")
    (stage / "empty.csv").write_text(HEADER)
    table = DeliveredFiles(spark, str(tmp_path / "target"), schema)
    names = ["good é.csv", "bad.csv", "empty.csv"]
    report = load_checked_files(spark, Stage(str(stage)), names, table, BOOKINGS)
    assert rows_of(report) == [("bad.csv", 2, 1, "rejected", 0), ("empty.csv", 0, 0, "loaded", 0), ("good é.csv", 2, 0, "loaded", 2)]
    (stage / "bad.csv").write_text(HEADER + "BK2,1,,4\n")
    assert rows_of(load_checked_files(spark, Stage(str(stage)), names, table, BOOKINGS)) == [("bad.csv", 1, 0, "loaded", 1)]
    assert load_checked_files(spark, Stage(str(stage)), names, table, BOOKINGS).count() == 0
    assert sorted(r["booking_id"] for r in table.read().collect()) == ["BK1", "BK1", "BK2"]


@pytest.mark.parametrize("name", ["my hosts.csv", "50%.csv", "a+b.csv", "é.csv"])
def test_staged_file_is_loaded_once_whatever_its_name(spark, tmp_path, name):
    stage = tmp_path / "a stage"
    stage.mkdir()
    (stage / name).write_text(HEADER + "BK1,1\nBK2,2\n")
    target = str(tmp_path / "target")
    assert load_staged_files(spark, Stage(str(stage)), [name], target, BOOKINGS) == {name: 2}
    assert load_staged_files(spark, Stage(str(stage)), [name], target, BOOKINGS) == {}
    assert [r["source_file"] for r in spark.read.parquet(target).collect()] == [name, name]


def test_csv_stream_takes_each_line_once(spark, tmp_path):
    landing, target, progress = tmp_path / "in", str(tmp_path / "out"), tmp_path / "progress"
    landing.mkdir()
    names = [f.name for f in RAW_TRIPS.fields if f.name != "source_file"]

    def drop(file, *lines):
        (landing / file).write_text("\n".join([",".join(names), *lines]) + "\n")

    def load():
        return stream_csv_trip_load(spark, str(landing), target, str(progress))

    drop("b 1.csv", "1,2024-03-10 02:30:00,n/a,1.0,2.50", "1,2024-03-10 02:30:00,n/a,1.0,2.50")
    drop("a.csv", '2,,,"",x, spaced ')
    assert load().count() == 3
    # A stop between writing the last batch and noting it as done.
    last = max((progress / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    (progress / "commits" / f".{last.name}.crc").unlink(missing_ok=True)
    assert load().count() == 3
    drop("0.csv", "3")
    load()
    found = load()
    assert found.schema.names == TYPED_TRIPS.names
    kept = found.select("vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "source_file")
    night = dt.datetime(2024, 3, 10, 2, 30)
    assert rows_of(kept) == sorted([(1, night, None, 1, "b 1.csv")] * 2 + [(2, None, None, None, "a.csv"), (3, None, None, None, "0.csv")], key=str)


def test_reconciliation_counts_copies(spark, tmp_path):
    schema = "n int, source_file string"
    source = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "b"), (3, "c")], schema)
    loaded = spark.createDataFrame([(1, "a"), (None, "a"), (None, "a"), (2, "b")], schema)
    report = taxi_checks.reconcile_load(source, loaded, str(tmp_path))
    assert rows_of(report) == [("a", 3, 3, 1, 1, "differs"), ("b", 1, 1, 0, 0, "complete"), ("c", 1, 0, 1, 0, "differs")]


def test_reconciliation_reads_whole_rows_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(n):
        read.add(1)
        return n

    schema = "n int, source_file string"
    source = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, None)], schema).withColumn("n", F.udf(counted, "int")("n"))
    loaded = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, None), (5, "d")], schema)
    report = taxi_checks.reconcile_load(source, loaded, str(tmp_path))
    assert rows_of(report) == [("a", 2, 2, 0, 0, "complete"), ("d", 0, 1, 0, 1, "differs"), (None, 2, 2, 1, 1, "differs")]
    assert rows_of(current(spark, f"{tmp_path}/differences")) == [(2, None, 1, 0), (5, "d", 0, 1), (None, None, 0, 1)]
    assert read.value == 4


def test_reconciliation_of_equal_tables_finds_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "n int, source_file string")
    assert rows_of(taxi_checks.reconcile_load(rows, rows, f"{tmp_path}/same")) == [("a", 2, 2, 0, 0, "complete"), ("b", 1, 1, 0, 0, "complete")]
    assert current(spark, f"{tmp_path}/same/differences").count() == 0
    assert taxi_checks.reconcile_load(rows.limit(0), rows.limit(0), f"{tmp_path}/none").count() == 0


def test_dashboard_without_postings(spark, sf0001):
    none = spark.read.parquet(f"{sf0001}/job_postings.parquet").limit(0)
    assert [r["postings"] for r in jobs_dashboard.dashboard_figures(none).collect()] == [0]


def test_raw_tables_are_profiled_as_stored(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "")], "`a b` int, t string")
    for _ in range(2):  # the second load replaces the first
        stored = raw_tables.load_raw_table(spark, rows, str(tmp_path / "full"))
    assert rows_of(raw_tables.column_profile(stored, "full")) == [("full", 1, "a b", "int", 3, 1), ("full", 2, "t", "string", 3, 2)]
    empty = raw_tables.load_raw_table(spark, rows.limit(0), str(tmp_path / "empty"))
    assert rows_of(raw_tables.column_profile(empty, "empty")) == [("empty", 1, "a b", "int", 0, 0), ("empty", 2, "t", "string", 0, 0)]


def test_load_speed_is_kept(spark, tmp_path):
    file = tmp_path / "trips_2024-01.csv"
    file.write_text("VendorID,total_amount\n1,2.00\n2,3.00\n")
    for run in range(2):
        row = raw_tables.timed_trip_load(spark, [str(file)], str(tmp_path / f"t{run}"), str(tmp_path / "history")).first()
        assert row["rows_loaded"] == 2 and row["rows_per_second_per_core"] == pytest.approx(2 / row["seconds"] / row["cores"])
    assert spark.read.parquet(str(tmp_path / "history")).count() == 2
