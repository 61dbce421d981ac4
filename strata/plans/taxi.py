"""Taxi trip reports and table maintenance.

Trips are the largest table (one pickup zone holds about a tenth of all rows).
Every report aggregates with map-side combine before its shuffle; the zone
lookup is broadcast by Spark when it is small; no report sorts the full table
except where the output order is the feature (top-k uses
``TakeOrderedAndProject``, i.e. a per-task heap).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import parse_wallclock, truncate_day
from strata.functions.schemas import TYPED_TRIPS
from strata.operators.latest import distinct_with_copies
from strata.operators.quality import rule_breaks
from strata.operators.ordering import number_rows_within, running_total
from strata.sinks.csv_out import write_csv_gzip
from strata.sinks.tables import small_frame
from strata.sources.csv_files import read_csv_declared
from strata.sources.jdbc import read_jdbc_ranges, write_jdbc
from strata.sources.trips import load_trips, read_raw_trips, typed_trips
from strata.workspace import run_dir, table_path

QUANTILE_ACCURACY = 10_000
TOP_PAIRS = 100
TOP_DAYS = 10


def trips_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return typed_trips(spark, table_path(sf_dir, "trips"))


def zones_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "zones"))


def with_pickup_date(trips: DataFrame) -> DataFrame:
    """Trips with a known pickup time, plus its date."""
    return trips.filter(F.col("tpep_pickup_datetime").isNotNull()).withColumn(
        "pickup_date", F.col("tpep_pickup_datetime").cast("date")
    )


def daily_counts(trips: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """Trips per pickup day (midnight, zone-free) for the ``k`` earliest days."""
    return (
        trips.filter(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(truncate_day("tpep_pickup_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.asc("day"))
        .limit(k)
    )


def trips_per_day(trips: DataFrame) -> DataFrame:
    """Trips, passengers and revenue per pickup date."""
    return (
        with_pickup_date(trips)
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def name_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and drop-off borough and zone names (NULL when unknown)."""
    z = zones.select("location_id", "borough", "zone")
    pu = z.select(
        F.col("location_id").alias("_pu_id"), F.col("borough").alias("pu_borough"), F.col("zone").alias("pu_zone")
    )
    do = z.select(
        F.col("location_id").alias("_do_id"), F.col("borough").alias("do_borough"), F.col("zone").alias("do_zone")
    )
    return (
        trips.join(pu, trips["pu_location_id"] == pu["_pu_id"], "left")
        .join(do, trips["do_location_id"] == do["_do_id"], "left")
        .drop("_pu_id", "_do_id")
    )


def trips_with_zones(raw: DataFrame, zones: DataFrame) -> DataFrame:
    return name_zones(
        raw.select("tpep_pickup_datetime", "pu_location_id", "do_location_id", "total_amount", "source_file"), zones
    )


def borough_daily(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough and date.

    Aggregating per (zone id, date) first shrinks the rows before the lookup
    join, then a second, tiny aggregate rolls zones up to boroughs.
    """
    per_zone = (
        with_pickup_date(trips)
        .groupBy("pu_location_id", "pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    z = zones.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pu_borough"))
    return (
        per_zone.join(z, "pu_location_id", "left")
        .groupBy("pu_borough", "pickup_date")
        .agg(F.sum("trips").cast("bigint").alias("trips"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
    )


def zone_hourly_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups, mean distance and revenue per pickup zone and hour of day."""
    per = (
        trips.filter(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy("pu_location_id", F.hour("tpep_pickup_datetime").cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(F.col("trip_distance").cast("double")).alias("avg_distance"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    z = zones.select(F.col("location_id").alias("pu_location_id"), "zone")
    return per.join(z, "pu_location_id", "left").select(
        "pu_location_id", "hour", "zone", "trips", "avg_distance", "revenue"
    )


def zone_pairs(trips: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """The ``k`` most travelled (pickup, drop-off) zone pairs, ranked."""
    counts = trips.groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.desc("trips"), F.asc_nulls_last("pu_location_id"), F.asc_nulls_last("do_location_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "pu_location_id",
        "do_location_id",
        "trips",
    )


def zone_pairs_named(trips: DataFrame, zones: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """The ``k`` most travelled zone pairs with borough and zone names of
    both ends (names join the ranked top ``k`` only)."""
    top = zone_pairs(trips, k)
    return name_zones(top, zones).select(
        "rank", "pu_location_id", "pu_borough", "pu_zone", "do_location_id", "do_borough", "do_zone", "trips"
    )


def trip_checks(pickup: str | Column, dropoff: str | Column) -> list[tuple[str, Column]]:
    """The source rules for trips with the given times.

    pickup_time and dropoff_time present, drop-off not before pickup (checked
    when both exist), fare at least 0, distance above 0.  A NULL value breaks
    its rule.
    """
    pu, do = (F.col(c) if isinstance(c, str) else c for c in (pickup, dropoff))
    return [
        ("pickup_time", pu.isNotNull()),
        ("dropoff_time", do.isNotNull()),
        ("order", pu.isNull() | do.isNull() | (do >= pu)),
        ("fare", F.col("fare_amount") >= 0),
        ("distance", F.col("trip_distance") > 0),
    ]


def trip_rule_breaks(raw: DataFrame) -> DataFrame:
    """Trips breaking a source rule, with the broken rules in a fixed order
    (see ``trip_checks``)."""
    checks = trip_checks(parse_wallclock("tpep_pickup_datetime"), parse_wallclock("tpep_dropoff_datetime"))
    columns = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount", "trip_distance", "source_file"]
    return rule_breaks(raw.select(*columns), checks)


def fare_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile trip total per pickup date."""
    t = F.col("total_amount").cast("double")
    return (
        with_pickup_date(trips)
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx(t, 0.5, accuracy).alias("p50_total"),
            F.percentile_approx(t, 0.9, accuracy).alias("p90_total"),
        )
    )


def load_audit(trips: DataFrame) -> DataFrame:
    """Rows per source file and the running total in file-name byte order."""
    per_file = trips.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
    return running_total(per_file, "source_file", "rows_loaded", "rows_total")


# --- query entry points ------------------------------------------------------


def run_taxi_trip_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw trip files into a new typed trip table; return the table.

    The table is created if missing, every file's rows are appended in one
    job, and the rows per file are stored in a load log beside the table.
    """
    root = run_dir(spark, "trips")
    target = f"{root}/trips"
    counts = load_trips(spark, read_raw_trips(spark, table_path(sf_dir, "trips")), target)
    log_schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("rows", T.LongType())])
    small_frame(spark, sorted(counts.items()), log_schema).write.parquet(f"{root}/load_log")
    return spark.read.parquet(target)


def run_taxi_daily_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_counts(trips_of(spark, sf_dir))


def run_taxi_trips_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trips_per_day(trips_of(spark, sf_dir))


def run_taxi_trips_with_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trips_with_zones(read_raw_trips(spark, table_path(sf_dir, "trips")), zones_of(spark, sf_dir))


def run_taxi_borough_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return borough_daily(trips_of(spark, sf_dir), zones_of(spark, sf_dir))


def run_taxi_zone_hourly_pickups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return zone_hourly_pickups(trips_of(spark, sf_dir), zones_of(spark, sf_dir))


def run_taxi_zone_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return zone_pairs(read_raw_trips(spark, table_path(sf_dir, "trips")))


def run_taxi_zone_pairs_named(spark: SparkSession, sf_dir: str) -> DataFrame:
    return zone_pairs_named(read_raw_trips(spark, table_path(sf_dir, "trips")), zones_of(spark, sf_dir))


def run_taxi_trip_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trip_rule_breaks(read_raw_trips(spark, table_path(sf_dir, "trips")))


def run_taxi_fare_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fare_quantiles(trips_of(spark, sf_dir))


def run_taxi_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the per-file load audit as a table and return it."""
    out = run_dir(spark, "trip_load_audit")
    load_audit(read_raw_trips(spark, table_path(sf_dir, "trips"))).write.parquet(out)
    return spark.read.parquet(out)


def run_taxi_load_row_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(sf_dir, "trips")).select(
        "source_file", "tpep_pickup_datetime", "pu_location_id", "do_location_id", "total_amount"
    )
    numbered = number_rows_within(raw, "source_file")
    return numbered.select(
        "source_file", "row_index", "tpep_pickup_datetime", "pu_location_id", "do_location_id", "total_amount"
    )


def run_taxi_trip_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one row per distinct typed trip with its copy count; return it."""
    out = run_dir(spark, "trips_dedup")
    distinct_with_copies(trips_of(spark, sf_dir)).write.parquet(out)
    return spark.read.parquet(out)


def write_clustered_trips(trips: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write trips partitioned by pickup date, sorted by pickup zone inside.

    A range shuffle on (pickup_date, pu_location_id) gives each task a narrow
    slice, so every date folder gets few files and each file holds a narrow
    zone range; Parquet min/max statistics then let a zone filter skip files
    and row groups while a date filter prunes whole folders.
    """
    with_date = trips.withColumn("pickup_date", F.col("tpep_pickup_datetime").cast("date"))
    n = partitions or int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = with_date.repartitionByRange(n, "pickup_date", "pu_location_id").sortWithinPartitions(
        "pickup_date", "pu_location_id"
    )
    laid_out.write.partitionBy("pickup_date").parquet(path)


CLUSTERED_SCHEMA = T.StructType(list(TYPED_TRIPS.fields) + [T.StructField("pickup_date", T.DateType())])


def run_taxi_trips_clustered(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = run_dir(spark, "trips_clustered")
    write_clustered_trips(trips_of(spark, sf_dir), out)
    return spark.read.schema(CLUSTERED_SCHEMA).parquet(out).select(
        "pickup_date", "pu_location_id", "tpep_pickup_datetime", "do_location_id", "total_amount", "source_file"
    )


GZIP_EXPORT_COLUMNS = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("source_file", T.StringType()),
    ]
)


def run_trips_csv_write_gzip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export typed trips as gzip CSV; return the files read back typed."""
    out = run_dir(spark, "trips_csv_gzip")
    trips = trips_of(spark, sf_dir).select(*GZIP_EXPORT_COLUMNS.fieldNames())
    write_csv_gzip(trips, out, timestamp_format="yyyy-MM-dd HH:mm:ss")
    return read_csv_declared(spark, out, GZIP_EXPORT_COLUMNS)


DATABASE_COPY_COLUMNS = [
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "pu_location_id",
    "do_location_id",
    "total_amount",
    "source_file",
]


def run_taxi_trips_database_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy typed trips into an in-process database table and read them back
    in parallel ranges of ``pu_location_id``."""
    from strata.sources.jdbc import private_database_url

    url = private_database_url()
    trips = trips_of(spark, sf_dir).select(*DATABASE_COPY_COLUMNS)
    write_jdbc(trips, url, "trips", mode="overwrite")
    return read_jdbc_ranges(spark, url, "trips", "pu_location_id", schema_like=trips.schema)


# Reference SQL (DuckDB dialect) for the exact reports.  Trip times are
# parsed with the same rule as the loader: the exact text form, else NULL.

WALLCLOCK_SQL = (
    "case when regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "then try_strptime({c}, '%Y-%m-%d %H:%M:%S') end"
)

TYPED_TRIPS_SQL = f"""
select vendor_id,
       {WALLCLOCK_SQL.format(c="tpep_pickup_datetime")} as tpep_pickup_datetime,
       {WALLCLOCK_SQL.format(c="tpep_dropoff_datetime")} as tpep_dropoff_datetime,
       cast(passenger_count as integer) as passenger_count,
       trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, source_file
from trips
"""

TAXI_TRIP_LOAD_SQL = TYPED_TRIPS_SQL

TAXI_DAILY_COUNTS_SQL = f"""
with t as ({TYPED_TRIPS_SQL})
select date_trunc('day', tpep_pickup_datetime) as day, count(*) as trips
from t where tpep_pickup_datetime is not null
group by 1 order by 1 limit 10
"""

TAXI_TRIPS_PER_DAY_SQL = f"""
with t as ({TYPED_TRIPS_SQL})
select cast(tpep_pickup_datetime as date) as pickup_date, count(*) as trips,
       cast(coalesce(sum(passenger_count), 0) as bigint) as passengers,
       sum(total_amount) as revenue
from t where tpep_pickup_datetime is not null group by 1
"""

TAXI_TRIPS_WITH_ZONES_SQL = """
select t.tpep_pickup_datetime, t.pu_location_id, t.do_location_id, t.total_amount, t.source_file,
       pz.borough as pu_borough, pz.zone as pu_zone, dz.borough as do_borough, dz.zone as do_zone
from trips t
left join zones pz on t.pu_location_id = pz.location_id
left join zones dz on t.do_location_id = dz.location_id
"""

TAXI_BOROUGH_DAILY_SQL = f"""
with t as ({TYPED_TRIPS_SQL})
select z.borough as pu_borough, cast(t.tpep_pickup_datetime as date) as pickup_date,
       count(*) as trips, sum(t.total_amount) as revenue
from t left join zones z on t.pu_location_id = z.location_id
where t.tpep_pickup_datetime is not null
group by 1, 2
"""

TAXI_ZONE_HOURLY_PICKUPS_SQL = f"""
with t as ({TYPED_TRIPS_SQL})
select t.pu_location_id, cast(hour(t.tpep_pickup_datetime) as integer) as hour, any_value(z.zone) as zone,
       count(*) as trips, avg(cast(t.trip_distance as double)) as avg_distance, sum(t.total_amount) as revenue
from t left join zones z on t.pu_location_id = z.location_id
where t.tpep_pickup_datetime is not null
group by 1, 2
"""

TAXI_ZONE_PAIRS_SQL = """
with c as (select pu_location_id, do_location_id, count(*) as trips from trips group by 1, 2)
select cast(row_number() over (order by trips desc, pu_location_id asc nulls last, do_location_id asc nulls last) as integer) as rank,
       pu_location_id, do_location_id, trips
from c order by trips desc, pu_location_id asc nulls last, do_location_id asc nulls last limit 100
"""

TAXI_TRIP_RULES_SQL = f"""
with t as (
  select tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, source_file,
         {WALLCLOCK_SQL.format(c="tpep_pickup_datetime")} as pu,
         {WALLCLOCK_SQL.format(c="tpep_dropoff_datetime")} as dof
  from trips
), b as (
  select tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance, source_file,
         list_filter([case when pu is null then 'pickup_time' end,
                      case when dof is null then 'dropoff_time' end,
                      case when pu is not null and dof is not null and dof < pu then 'order' end,
                      case when coalesce(fare_amount >= 0, false) = false then 'fare' end,
                      case when coalesce(trip_distance > 0, false) = false then 'distance' end],
                     lambda x: x is not null) as broken
  from t
)
select * from b where len(broken) > 0
"""

TAXI_LOAD_AUDIT_SQL = """
with c as (select source_file, count(*) as rows_loaded from trips group by 1)
select source_file, rows_loaded, sum(rows_loaded) over (order by source_file rows between unbounded preceding and current row) as rows_total
from c
"""

TAXI_TRIP_DEDUP_SQL = f"""
with t as ({TYPED_TRIPS_SQL})
select *, count(*) as copies from t group by all
"""

TRIPS_CSV_WRITE_GZIP_SQL = f"""
select vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, total_amount, source_file
from ({TYPED_TRIPS_SQL})
"""

TAXI_TRIPS_DATABASE_COPY_SQL = f"""
select vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, pu_location_id, do_location_id,
       total_amount, source_file
from ({TYPED_TRIPS_SQL})
"""

TAXI_TRIPS_CLUSTERED_SQL = f"""
select cast(tpep_pickup_datetime as date) as pickup_date, pu_location_id, tpep_pickup_datetime, do_location_id,
       total_amount, source_file
from ({TYPED_TRIPS_SQL})
"""


def payment_monthly(trips: DataFrame) -> DataFrame:
    """Trips, tips and revenue per pickup month and payment type."""
    return (
        trips.filter(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy(F.trunc(F.col("tpep_pickup_datetime").cast("date"), "month").alias("month"), "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("tip_amount").alias("tips"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def run_taxi_payment_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return payment_monthly(trips_of(spark, sf_dir))


TAXI_PAYMENT_MONTHLY_SQL = f"""
with t as ({TYPED_TRIPS_SQL})
select cast(date_trunc('month', tpep_pickup_datetime) as date) as month, payment_type, count(*) as trips,
       sum(tip_amount) as tips, sum(total_amount) as revenue
from t where tpep_pickup_datetime is not null group by 1, 2
"""

TAXI_LOAD_ROW_INDEX_SQL = """
with p as (select *, row_number() over () as pos from trips)
select source_file, row_number() over (partition by source_file order by pos) - 1 as row_index,
       tpep_pickup_datetime, pu_location_id, do_location_id, total_amount
from p
"""

TAXI_ZONE_PAIRS_NAMED_SQL = f"""
with p as ({TAXI_ZONE_PAIRS_SQL})
select p.rank, p.pu_location_id, pz.borough as pu_borough, pz.zone as pu_zone,
       p.do_location_id, dz.borough as do_borough, dz.zone as do_zone, p.trips
from p left join zones pz on p.pu_location_id = pz.location_id
left join zones dz on p.do_location_id = dz.location_id
"""
