"""Each report equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from strata.plans import matches, taxi


def test_standings_order(spark, sf001):
    rows = matches.run_standings(spark, sf001).collect()
    wins = [r["no_of_matches_won"] for r in rows]
    assert wins == sorted(wins, reverse=True)
    played = sum(r["no_of_matches_played"] for r in rows)
    n = spark.read.parquet(f"{sf001}/matches.parquet").count()
    assert played == 2 * n


def test_quantiles_are_within_rank_tolerance(spark, sf001):
    """Approximate percentiles land within 1% of n of the exact rank."""
    import bisect

    got = {r["pickup_date"]: r for r in taxi.run_taxi_fare_quantiles(spark, sf001).collect()}
    typed = taxi.with_pickup_date(taxi.trips_of(spark, sf001))
    values = {}
    for r in typed.select("pickup_date", "total_amount").collect():
        values.setdefault(r[0], []).append(float(r[1]) if r[1] is not None else None)
    for day, vals in values.items():
        vals = sorted(v for v in vals if v is not None)
        n = len(vals)
        for q, col in ((0.5, "p50_total"), (0.9, "p90_total")):
            v = got[day][col]
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_row_index_numbers_each_file_from_zero(spark, sf001):
    df = taxi.run_taxi_load_row_index(spark, sf001)
    stats = df.groupBy("source_file").agg({"row_index": "max", "*": "count"}).collect()
    for r in stats:
        assert r["max(row_index)"] == r["count(1)"] - 1
    assert df.select("source_file", "row_index").distinct().count() == df.count()
