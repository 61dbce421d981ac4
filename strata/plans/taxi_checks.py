"""Checks of loaded trips: against their source files, and for unusual trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.taxi import TYPED_TRIPS_SQL, trips_of
from strata.sinks.tables import commit, current, read_table

# --- a table against its source -------------------------------------------------

REPORT_COUNTS = ("rows_expected", "rows_found", "rows_missing", "rows_surplus")


def reconcile_load(source: DataFrame, loaded: DataFrame, root: str) -> DataFrame:
    """Compare a loaded trip table with its source row by row.

    Rows match if all columns are equal, NULL equal to NULL; the order doesn't
    matter.  The copies of a row that only one side has are stored as table
    ``differences`` (with ``missing`` and ``surplus``).  Returned is the table
    ``report``: per file the rows expected, found, missing and surplus, and
    whether the load is complete.  Whole rows move once, for the differences, and
    copies of a row are counted where they lie before that.  The report adds up
    the stored differences and needs only the file of every other row.
    """
    spark = source.sparkSession
    sides = source.withColumn("_n", F.lit(1)).unionByName(loaded.withColumn("_n", F.lit(-1)))
    more, none = F.col("_n"), F.lit(0).cast("long")  # copies that the source has beyond the table's
    differences = sides.groupBy(*source.columns).agg(F.sum("_n").alias("_n")).filter(more != 0).select(
        *source.columns, F.greatest(more, none).alias("missing"), F.greatest(-more, none).alias("surplus")
    )
    _, stored = commit(differences, f"{root}/differences")

    def per_file(rows: DataFrame, **counts: Column) -> DataFrame:
        return rows.select("source_file", *[counts.get(c, none).alias(c) for c in REPORT_COUNTS])

    one = F.lit(1).cast("long")
    parts = per_file(source, rows_expected=one).unionByName(per_file(loaded, rows_found=one)).unionByName(
        per_file(read_table(spark, stored, differences.schema), rows_missing=F.col("missing"), rows_surplus=F.col("surplus"))
    )
    report = parts.groupBy("source_file").agg(*[F.sum(c).alias(c) for c in REPORT_COUNTS])
    complete = (F.col("rows_missing") == 0) & (F.col("rows_surplus") == 0)
    commit(report.withColumn("status", F.when(complete, "complete").otherwise("differs")), f"{root}/report")
    return current(spark, f"{root}/report")


# --- unusual trips ---------------------------------------------------------------


def trip_outliers(trips: DataFrame, times: int = 5, least: int = 3) -> DataFrame:
    """Trips that took or cost more than ``times`` the median between their two
    zones, in that direction.

    Rows that differ in their file at most are one trip.  Trips without both
    times in order, a drop-off zone and a fare above 0 are left out, as are
    pairs of zones with fewer than ``least`` trips.  The medians are exact.
    """
    begin, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    pair = ["pu_location_id", "do_location_id"]
    known = trips.drop("source_file").filter((end > begin) & F.col("do_location_id").isNotNull() & (F.col("fare_amount") > 0)).distinct()
    known = known.select("tpep_pickup_datetime", "tpep_dropoff_datetime", *pair, F.timestamp_diff("SECOND", begin, end).alias("seconds"), "fare_amount")
    cents = (F.col("fare_amount") * 100).cast("long")  # whole numbers keep the median exact
    usual = known.groupBy(*pair).agg(
        F.percentile("seconds", 0.5).cast("decimal(20,1)").alias("usual_seconds"),
        (F.percentile(cents, 0.5).cast("decimal(21,1)") / 100).cast("decimal(20,3)").alias("usual_fare"),
        F.count(F.lit(1)).alias("_trips"),
    )
    compared = known.join(usual.filter(F.col("_trips") >= least), pair)
    slow, dear = F.col("seconds") > times * F.col("usual_seconds"), F.col("fare_amount") > times * F.col("usual_fare")
    return compared.filter(slow | dear).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", *pair, "seconds", "usual_seconds", "fare_amount", "usual_fare",
        slow.alias("slow"), dear.alias("dear"),
    )


def run_taxi_trip_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trip_outliers(trips_of(spark, sf_dir))


TAXI_TRIP_OUTLIERS_SQL = f"""
with t as (select distinct * exclude (source_file) from ({TYPED_TRIPS_SQL})
           where tpep_dropoff_datetime > tpep_pickup_datetime and do_location_id is not null and fare_amount > 0),
s as (select *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) as seconds from t),
u as (select pu_location_id, do_location_id, cast(median(seconds) as decimal(20,1)) as usual_seconds,
             cast(median(cast(fare_amount * 100 as bigint)) / 100 as decimal(20,3)) as usual_fare
      from s group by 1, 2 having count(*) >= 3)
select tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, seconds, usual_seconds, fare_amount, usual_fare,
       seconds > 5 * usual_seconds as slow, fare_amount > 5 * usual_fare as dear
from s join u using (pu_location_id, do_location_id) where seconds > 5 * usual_seconds or fare_amount > 5 * usual_fare
"""
