"""Operators on small rows built by the tests, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.columns import eq_flag, multiply, parse_wallclock, tag_bands, trim_ws, truncate_day
from strata.operators import ordering
from strata.operators.history import history, merge_history
from strata.operators.incremental import append_newer, replay_batches
from strata.operators.latest import distinct_with_copies, latest_per_key
from strata.operators.quality import orphans, primary_key_breaks, repeated_values
from strata.operators.upsert import merge_latest
from strata.plans.matches import standings
from strata.workspace import run_dir

T = dt.datetime


def _k(row):
    return tuple((v is None, v if v is not None else 0 if not isinstance(v, dt.datetime) else T(1, 1, 1)) for v in row)


def rows_of(df, width=None):
    return sorted((tuple(r)[:width] if width else tuple(r) for r in df.collect()), key=_k)


def test_parse_wallclock_keeps_gap_hour_and_nulls_bad_text(spark):
    df = spark.createDataFrame(
        [("2024-03-10 02:30:00",), ("2024-02-30 10:00:00",), ("n/a",), ("",), (None,), ("2024-01-05",)], "s string"
    )
    got = [r[0] for r in df.select(parse_wallclock("s")).collect()]
    assert got == [T(2024, 3, 10, 2, 30), None, None, None, None, None]


def test_column_helpers(spark):
    df = spark.createDataFrame([(" \tA b\t ", 49.99, 3, 2.5)], "s string, r double, n long, p double")
    r = df.select(
        trim_ws("s").alias("t"),
        tag_bands("r", [(50, "low"), (90, "medium")], "high").alias("band"),
        multiply("n", "p").alias("m"),
        eq_flag(F.lit(None).cast("string"), F.lit(None).cast("string")).alias("f"),
    ).collect()[0]
    assert (r["t"], r["band"], r["m"], r["f"]) == ("A b", "low", 7.5, 0)
    edges = spark.createDataFrame([(100.0,), (200.0,), (-1.0,), (None,)], "p double")
    bands = [x[0] for x in edges.select(tag_bands("p", [(100, "low"), (200, "medium")], "high")).collect()]
    assert bands == ["medium", "high", "low", None]


def test_truncate_day_is_zone_free(spark):
    df = spark.createDataFrame([(T(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
    assert df.select(truncate_day("ts")).collect()[0][0] == T(2024, 3, 10)


def test_standings_edge_cases(spark):
    rows = [("A", "B", "A"), ("B", "C", None), ("A", "C", "draw"), ("C", "C", "C"), (None, "A", "A")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "match_id long, team_1 string, team_2 string, winner string")
    got = [tuple(r) for r in standings(df).collect()]
    assert got == [("A", 3, 2, 1), ("C", 4, 2, 2), ("B", 2, 0, 2), (None, 1, 0, 1)]


def test_latest_per_key_null_lowest_and_ties(spark):
    df = spark.createDataFrame(
        [(1, None, "f1", 0, "a"), (1, T(2024, 1, 1), "f1", 1, "b"), (1, T(2024, 1, 1), "f2", 0, "c"),
         (2, None, "f1", 2, "d")],
        "k long, ts timestamp_ntz, f string, pos long, v string",
    )
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", ["ts", "f", "pos"]).collect()}
    assert got == {1: "c", 2: "d"}


def test_distinct_with_copies_counts_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a long, b string")
    got = sorted(tuple(r) for r in distinct_with_copies(df).collect())
    assert got == [(1, None, 2), (2, "x", 1)]


def test_replay_batches_equals_one_run_per_batch(spark):
    rows = [
        ("f1", T(2024, 1, 5)), ("f1", None), ("f1", T(2024, 1, 3)),
        ("f2", T(2024, 1, 5)), ("f2", T(2024, 1, 6)), ("f2", T(2024, 1, 2)), ("f2", None),
        ("f3", T(2024, 1, 4)), ("f3", T(2024, 1, 7)), ("f3", T(2024, 1, 7)),
    ]
    df = spark.createDataFrame(rows, "source_file string, created_at timestamp_ntz")
    one_pass = rows_of(replay_batches(df))
    target = run_dir(spark, "bronze_test")
    for f in ("f1", "f2", "f3"):
        append_newer(spark, df.filter(F.col("source_file") == f), target)
    again = append_newer(spark, df, target)
    stepwise = rows_of(spark.read.parquet(target))
    assert one_pass == stepwise
    assert again == 0
    assert len(one_pass) == 3 + 1 + 2


def test_merge_latest_is_idempotent_and_order_free(spark):
    a = spark.createDataFrame([(1, T(2024, 1, 2), "x"), (2, T(2024, 1, 1), "y")], "k long, ts timestamp_ntz, v string")
    b = spark.createDataFrame([(1, T(2024, 1, 1), "late"), (3, T(2024, 1, 3), "z")], "k long, ts timestamp_ntz, v string")
    ab = merge_latest(merge_latest(None, a, "k", ["ts"]), b, "k", ["ts"])
    ba = merge_latest(merge_latest(None, b, "k", ["ts"]), a, "k", ["ts"])
    abb = merge_latest(ab, b, "k", ["ts"])
    assert rows_of(ab) == rows_of(ba) == rows_of(abb)
    assert {r[0]: r[2] for r in rows_of(ab)} == {1: "x", 2: "y", 3: "z"}


def test_history_slots_late_version(spark):
    schema = "k long, created_at timestamp_ntz, v string, _arrival long"
    first = spark.createDataFrame([(1, T(2024, 1, 1), "a", 0), (1, T(2024, 1, 9), "c", 1), (1, None, "x", 2)], schema)
    late = spark.createDataFrame([(1, T(2024, 1, 5), "b", 3), (1, T(2024, 1, 9), "c", 1)], schema)
    merged = merge_history(history(first, "k", ["v"]), late, "k", ["v"])
    full = history(first.unionByName(late), "k", ["v"])
    assert rows_of(merged, 5) == rows_of(full, 5)
    assert rows_of(full, 5) == [
        (1, T(2024, 1, 1), T(2024, 1, 5), False, "a"),
        (1, T(2024, 1, 5), T(2024, 1, 9), False, "b"),
        (1, T(2024, 1, 9), None, True, "c"),
    ]


def test_quality_checks(spark):
    parent = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, -1)], "cid long, id long")
    assert rows_of(primary_key_breaks(parent, "id")) == [(1, 2), (None, 1)]
    assert [tuple(r) for r in repeated_values(parent, "id").collect()] == [(1, 2)]
    assert sorted(r["cid"] for r in orphans(child, parent, "id").collect()) == [11, 13]


def test_number_rows_within_small_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "CHUNK_ROWS", 7)
    rows = [("b" if i % 3 else "a", i) for i in range(50)]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "g string, v long").coalesce(1).write.parquet(path)
    got = ordering.number_rows_within(spark.read.parquet(path), "g").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["row_index"], r["v"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(len(pairs)))
        assert [p[1] for p in pairs] == sorted(p[1] for p in pairs)


def test_rank_rows_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(100)], "id long, rev double").repartition(5)
    got = ordering.rank_rows(df, [F.desc("rev"), F.asc("id")]).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 101))
    keys = [(-r["rev"], r["id"]) for r in got]
    assert keys == sorted(keys)


def test_next_within_key_matches_window_lead_with_a_hot_key(spark):
    from pyspark.sql import Window

    rows = [(1, i) for i in range(300)] + [(None, i) for i in range(50)] + [(k, i) for k in range(2, 40) for i in range(0, 9, 3)]
    df = spark.createDataFrame(rows, "k long, t long").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = rows_of(ordering.next_within_key(df, "k", "t", "nxt"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = rows_of(df.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t"))))
    assert got == expected


def test_append_after_a_lost_mark_adds_nothing(spark):
    df = spark.createDataFrame(
        [("f1", T(2024, 1, 1)), ("f1", T(2024, 1, 2))], "source_file string, created_at timestamp_ntz"
    )
    target = run_dir(spark, "lost_mark")
    # A first run that appended its rows but never recorded the mark.
    df.write.parquet(target)
    assert append_newer(spark, df, target) == 0


def test_rows_without_a_time_enter_with_the_first_batch_only(spark):
    rows = [("f1", None), ("f2", None), ("f2", T(2024, 1, 2)), ("f3", T(2024, 1, 1))]
    df = spark.createDataFrame(rows, "source_file string, created_at timestamp_ntz")
    target = run_dir(spark, "untimed")
    for f in ("f1", "f2", "f3"):
        append_newer(spark, df.filter(F.col("source_file") == f), target)
    expected = [("f1", None), ("f2", T(2024, 1, 2))]
    assert rows_of(replay_batches(df)) == rows_of(spark.read.parquet(target)) == rows_of(spark.createDataFrame(expected, df.schema))


def test_merging_a_row_without_a_key_twice_keeps_one(spark):
    a = spark.createDataFrame([(None, T(2024, 1, 2), "x"), (2, T(2024, 1, 1), "y")], "k long, ts timestamp_ntz, v string")
    once = merge_latest(None, a, "k", ["ts"])
    assert rows_of(merge_latest(once, a, "k", ["ts"])) == rows_of(once)
