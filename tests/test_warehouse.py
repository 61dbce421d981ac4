"""Warehouse properties: rebuilding is idempotent, batches equal a refresh."""

from pyspark.sql import functions as F

from strata.plans import rental
from strata.sinks.tables import current
from strata.workspace import run_dir


def _rows(df):
    return sorted(map(str, df.collect()))


def test_build_twice_gives_same_tables(spark, sf0001):
    wh = rental.Warehouse(spark, run_dir(spark, "wh_twice"))
    staging = {k: rental.staging_of(spark, sf0001, k) for k in ("hosts", "listings", "bookings")}
    first = _rows(wh.build(staging))
    tables = {k: _rows(rental.public(wh.silver_table(k))) for k in rental.KEYS}
    bronze = spark.read.parquet(wh.path("bronze_bookings")).count()
    second = _rows(wh.build(staging))
    assert first == second
    assert {k: _rows(rental.public(wh.silver_table(k))) for k in rental.KEYS} == tables
    assert spark.read.parquet(wh.path("bronze_bookings")).count() == bronze
    obt = spark.read.parquet(wh.path("gold_obt"))
    assert obt.count() == obt.select("booking_id").distinct().count()


def test_snapshot_has_one_current_version_per_key(spark, sf0001):
    wh = rental.Warehouse(spark, run_dir(spark, "wh_dims"))
    dim = wh.build_snapshot("hosts", rental.staging_of(spark, sf0001, "hosts"))
    per_key = dim.groupBy("host_id").agg(F.sum(F.col("is_current").cast("int")).alias("c"))
    assert per_key.filter("c != 1").count() == 0
    overlaps = dim.alias("a").join(dim.alias("b"), "host_id").filter(
        (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") > F.col("b.valid_from")))
    )
    assert overlaps.count() == 0


def test_batch_upserts_equal_full_refresh_and_replays_change_nothing(spark, sf0001):
    staging = rental.staging_of(spark, sf0001, "bookings")
    names = rental.batch_names(staging)[:12]
    subset = staging.filter(F.col("source_file").isin(names))
    root = run_dir(spark, "silver_replay_test")
    number, path = 0, None
    for name in names + names[:3]:
        batch = rental.clean_bookings(subset.filter(F.col("source_file") == name)).select(
            *rental.SILVER_COLUMNS["bookings"], "_arrival"
        )
        stored = spark.read.parquet(path) if path else None
        number, path = rental.commit(rental.merge_latest(stored, batch, "booking_id", rental.LATEST), root, after=number)
    refreshed = rental.full_refresh_bookings(spark, subset, run_dir(spark, "refresh_test"))
    assert _rows(rental.public(spark.read.parquet(path))) == _rows(rental.public(refreshed))
    assert current(spark, root) is not None


def test_replay_resumes_after_a_stop(spark, sf0001):
    staging = rental.staging_of(spark, sf0001, "hosts")
    names = rental.batch_names(staging)
    root = run_dir(spark, "resume_test")
    # Stop after the first half of the files, then run again over all of them.
    rental.replay_host_history(spark, staging.filter(F.col("source_file").isin(names[: len(names) // 2])), root)
    resumed = rental.replay_host_history(spark, staging, root)
    full = rental.history(staging, "host_id", rental.SNAPSHOT_COLUMNS["hosts"])
    assert _rows(rental.public(resumed)) == _rows(rental.public(full))
    assert rental.committed_labels(spark, root) == set(names)


def test_new_files_and_replaced_lookups_are_seen_in_the_same_session(spark, tmp_path):
    import datetime as dt
    import shutil

    from strata.operators.incremental import replay_batches
    from strata.plans.taxi import name_zones

    def day(d):
        return dt.datetime(2024, 1, d)

    schema = "source_file string, created_at timestamp_ntz"

    def drop(name, rows, into):
        made = str(tmp_path / f"made_{name}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(made)
        part = next(p for p in (tmp_path / f"made_{name}").iterdir() if p.suffix == ".parquet")
        into.mkdir(exist_ok=True)
        shutil.copy(part, into / f"{name}.parquet")  # arrives from outside Spark

    folder = tmp_path / "staging"
    drop("f1", [("f1", day(5))], folder)
    assert replay_batches(spark.read.parquet(str(folder))).count() == 1
    drop("f2", [("f2", day(4)), ("f2", None), ("f2", day(6))], folder)
    kept = replay_batches(spark.read.parquet(str(folder))).collect()
    assert sorted(r["created_at"] for r in kept) == [day(5), day(6)]

    trips = spark.createDataFrame([(1, 1)], "pu_location_id int, do_location_id int")
    for name in ("old", "new"):
        zones = str(tmp_path / "zones")
        spark.createDataFrame([(1, name, name)], "location_id int, borough string, zone string").write.mode("overwrite").parquet(zones)
        assert name_zones(trips, spark.read.parquet(zones)).first()["pu_zone"] == name


def test_refresh_lowers_the_mark_and_takes_late_rows(spark, sf0001):
    wh = rental.Warehouse(spark, run_dir(spark, "wh_refresh"))
    staging = {k: rental.staging_of(spark, sf0001, k) for k in rental.KEYS}
    future = F.when(F.col("booking_id") == staging["bookings"].first()["booking_id"], F.lit("2099-01-01").cast("timestamp_ntz"))
    wrong = staging | {"bookings": staging["bookings"].withColumn("created_at", F.coalesce(future, "created_at"))}
    wh.build(wrong)
    wh.refresh(staging)
    assert spark.read.parquet(wh.path("bronze_bookings")).count() == staging["bookings"].count()
    newest = staging["bookings"].filter("listing_id > 0 and nights_booked > 0 and booking_amount >= 0").limit(1)
    later = newest.withColumns({"booking_id": F.lit("BKnew"), "created_at": F.lit("2031-01-01").cast("timestamp_ntz")})
    wh.build_bronze("bookings", later)
    assert wh.build_silver("bookings").filter("booking_id = 'BKnew'").count() == 1
