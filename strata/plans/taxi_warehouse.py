"""The trip warehouse: checked trips, replaceable files and the fleet in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import truncate_hour
from strata.functions.schemas import TYPED_TRIPS
from strata.operators.latest import distinct_with_copies
from strata.operators.ordering import running_sum
from strata.operators.quality import broken_rules
from strata.plans.taxi import TYPED_TRIPS_SQL, name_zones, trip_checks, trips_of, zones_of
from strata.sinks.deliveries import DeliveredFiles
from strata.sinks.tables import commit, current
from strata.workspace import run_dir

# --- building ----------------------------------------------------------------


def build_trip_warehouse(spark: SparkSession, trips: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Store checked trips and account for every row of every file.

    Of rows that repeat in all columns one goes on.  Trips that break a source
    rule go to the table ``quarantine`` with the broken rules, all others to
    ``trips`` with the zone names of both ends.  Returns the table ``report``:
    per file the rows read, repeated, quarantined and stored and the stored
    amount.  Each table is replaced as a whole by a new version, so building
    again from the same trips gives the same tables.
    """
    path = run_dir(spark, "checked_trips")
    distinct = distinct_with_copies(trips)
    distinct.withColumn("broken", broken_rules(trip_checks("tpep_pickup_datetime", "tpep_dropoff_datetime"))).write.parquet(path)
    checked = spark.read.parquet(path)
    bad = F.size("broken") > 0
    commit(name_zones(checked.filter(~bad).drop("broken", "copies"), zones), f"{root}/trips")
    commit(checked.filter(bad).drop("copies"), f"{root}/quarantine")
    amount = F.coalesce(F.sum(F.when(~bad, F.col("total_amount"))), F.lit(0))
    report = checked.groupBy("source_file").agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("rows_repeated"),
        F.count_if(bad).alias("rows_quarantined"),
        F.count_if(~bad).alias("rows_stored"),
        amount.cast("decimal(28,2)").alias("amount_stored"),
    )
    commit(report, f"{root}/report")
    return current(spark, f"{root}/report")


def run_taxi_warehouse_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = run_dir(spark, "trip_warehouse")
    return build_trip_warehouse(spark, trips_of(spark, sf_dir), zones_of(spark, sf_dir), root)


TAXI_WAREHOUSE_BUILD_SQL = f"""
with t as ({TYPED_TRIPS_SQL}),
d as (select *, count(*) as copies from t group by all),
q as (select *, coalesce(tpep_pickup_datetime <= tpep_dropoff_datetime and fare_amount >= 0 and trip_distance > 0, false) as good from d)
select source_file, cast(sum(copies) as bigint) as rows_read, cast(sum(copies - 1) as bigint) as rows_repeated,
       count(*) filter (not good) as rows_quarantined, count(*) filter (good) as rows_stored,
       cast(coalesce(sum(total_amount) filter (good), 0) as decimal(28,2)) as amount_stored
from q group by source_file
"""

# --- files delivered again ----------------------------------------------------


def trip_table(spark: SparkSession, root: str) -> DeliveredFiles:
    """The typed trips at ``root``, replaceable file by file."""
    return DeliveredFiles(spark, root, TYPED_TRIPS)


# --- fleet in use --------------------------------------------------------------


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """Trips begun and most trips under way at one moment, per clock hour.

    A trip is under way from its pickup, included, to its drop-off, excluded.
    Rows that differ in their file at most are one trip; trips without both
    times in order are left out.  Begins and ends are summed per moment, then
    along time, over ranges of time side by side; the trips under way when an
    hour starts are those before its first event.
    """
    begin, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    known = trips.drop("source_file").filter(end > begin).distinct()
    event = F.explode(
        F.array(F.struct(begin.alias("at"), F.lit(1).alias("begun"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(0).alias("begun"), F.lit(-1).alias("step")))
    )
    moments = known.select(event.alias("e")).groupBy("e.at").agg(F.sum("e.begun").alias("begun"), F.sum("e.step").alias("step"))
    levels = running_sum(moments, "at", "step", "level")
    hour = truncate_hour("at").alias("hour")
    hours = levels.groupBy(hour).agg(
        F.sum("begun").alias("pickups"), F.max("level").alias("highest"), F.min("at").alias("first"),
        F.min_by(F.col("level") - F.col("step"), "at").alias("carried"),
    )
    peak = F.when(F.col("first") > F.col("hour"), F.greatest("highest", "carried")).otherwise(F.col("highest"))
    return hours.filter("pickups > 0").select("hour", "pickups", peak.alias("peak_trips"))


def run_taxi_fleet_in_use(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fleet_in_use(trips_of(spark, sf_dir))


# Counts the trips under way at each pickup and each start of an hour directly.
TAXI_FLEET_IN_USE_SQL = f"""
with t as (select distinct * exclude (source_file) from ({TYPED_TRIPS_SQL}) where tpep_dropoff_datetime > tpep_pickup_datetime),
m as (select date_trunc('hour', tpep_pickup_datetime) as hour, tpep_pickup_datetime as moment from t
      union select date_trunc('hour', tpep_pickup_datetime), date_trunc('hour', tpep_pickup_datetime) from t),
b as (select tpep_pickup_datetime as moment, max(n) as n
      from (select *, row_number() over (order by tpep_pickup_datetime) as n from t) group by 1),
e as (select tpep_dropoff_datetime as moment, max(n) as n
      from (select *, row_number() over (order by tpep_dropoff_datetime) as n from t) group by 1),
under_way as (select m.hour, coalesce(b.n, 0) - coalesce(e.n, 0) as n
              from m asof left join b on m.moment >= b.moment asof left join e on m.moment >= e.moment),
p as (select date_trunc('hour', tpep_pickup_datetime) as hour, count(*) as pickups from t group by 1)
select p.hour, p.pickups, max(u.n) as peak_trips from p join under_way u using (hour) group by 1, 2
"""
