"""Rental reports over time: bookings at the terms of their day, what each file
changed, how revenue moved since, and what the incremental loads left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import month_start
from strata.operators.as_of import as_of_join
from strata.operators.changes import batch_changes
from strata.operators.history import history
from strata.plans.rental import (
    DIM_HOSTS_SQL,
    DIM_LISTINGS_SQL,
    KEYS,
    LATEST,
    SILVER_BOOKINGS_SQL,
    SILVER_COLUMNS,
    SNAPSHOT_COLUMNS,
    STAGING_COLUMNS,
    clean_bookings,
    public,
    silver_layer,
    staging_of,
)
from strata.sinks.deltas import DeltaTable
from strata.workspace import run_dir, table_path

# --- terms valid at booking time ------------------------------------------------


def bookings_as_of(bookings: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each booking with the listing's price and the host's standing that were
    valid when it was made, from their histories (see ``as_of_join``)."""
    kept = bookings.select("booking_id", "booking_date", "listing_id", "nights_booked")
    listed = as_of_join(kept, listings, "listing_id", "booking_date", ["host_id", "city", "price_per_night"])
    hosted = as_of_join(listed, hosts, "host_id", "booking_date", ["is_superhost", "response_rate"])
    value = F.col("nights_booked").cast("decimal(19,0)") * F.col("price_per_night")
    return hosted.withColumn("stay_value", value.cast("decimal(38,2)"))


def run_rental_bookings_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    dims = {k: history(staging_of(spark, sf_dir, k), KEYS[k], SNAPSHOT_COLUMNS[k]) for k in ("listings", "hosts")}
    return bookings_as_of(silver_layer(spark, sf_dir, "bookings"), dims["listings"], dims["hosts"])


RENTAL_BOOKINGS_AS_OF_SQL = f"""
with b as ({SILVER_BOOKINGS_SQL}), l as ({DIM_LISTINGS_SQL}), h as ({DIM_HOSTS_SQL})
select b.booking_id, b.booking_date, b.listing_id, b.nights_booked, l.host_id, l.city, l.price_per_night, h.is_superhost,
       h.response_rate, cast(b.nights_booked * l.price_per_night as decimal(38,2)) as stay_value
from b
left join l on l.listing_id = b.listing_id and b.booking_date >= l.valid_from and (l.valid_to is null or b.booking_date < l.valid_to)
left join h on h.host_id = l.host_id and b.booking_date >= h.valid_from and (h.valid_to is null or b.booking_date < h.valid_to)
"""

# --- changes per booking file ------------------------------------------------------

BOOKING_VALUES = [c for c in SILVER_COLUMNS["bookings"] if c != "booking_id"]


def merge_booking_files(staging: DataFrame, silver: DeltaTable) -> DataFrame:
    """Merge the booking files in ``staging``, in name order, into ``silver``
    and return what each file changed there.

    Only the changes are stored: the silver table is the last change of every
    booking, so table and changes can't part.  Files merged before change
    nothing.
    """
    rows = clean_bookings(staging).withColumn("batch", F.col("_arrival.source_file"))
    before = len(silver.parts)
    silver.add(batch_changes(silver.read(), rows, "booking_id", LATEST, BOOKING_VALUES))
    return silver.spark.read.parquet(silver.parts[before])


def booking_table(spark: SparkSession, root: str) -> DeltaTable:
    """The silver bookings at ``root``, kept as changes."""
    return DeltaTable(spark, root, "booking_id", LATEST)


def _booking_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    table = booking_table(spark, run_dir(spark, "silver_booking_changes"))
    return merge_booking_files(staging_of(spark, sf_dir, "bookings"), table)


def run_silver_bookings_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    changes = public(_booking_changes(spark, sf_dir))
    return changes.select(F.col("batch").alias("source_file"), "booking_id", "change", *BOOKING_VALUES)


_VALUES = ", ".join(BOOKING_VALUES)

SILVER_BOOKINGS_CHANGES_SQL = f"""
with p as (select *, row_number() over () as pos from bookings),
v as (select *, row_number() over (partition by booking_id order by created_at nulls first, source_file, pos) as o
      from p where listing_id is not null and nights_booked > 0 and booking_amount >= 0),
c as (select source_file as own_file, o, booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee,
             cast(booking_amount + coalesce(cleaning_fee, 0) + coalesce(service_fee, 0) as decimal(20,2)) as total_amount,
             lower(regexp_replace(booking_status, '^[ \\t]+|[ \\t]+$', '', 'g')) as booking_status, created_at from v),
f as (select booking_id, own_file as source_file, max(o) as o from c group by all),
s as (select booking_id, source_file, max(o) over (partition by booking_id order by source_file) as o from f),
r as (select s.source_file, c.* from s join c using (booking_id, o)),
d as (select *, lag(row({_VALUES})) over (partition by booking_id order by source_file) as earlier,
             row_number() over (partition by booking_id order by source_file) as n from r)
select source_file, booking_id, case when n = 1 then 'insert' else 'update' end as change, {_VALUES}
from d where n = 1 or row({_VALUES}) is distinct from earlier
"""

# --- how revenue moved ----------------------------------------------------------------


def revenue_bridge(changes: DataFrame) -> DataFrame:
    """Per month of booking: confirmed revenue as first reported, the rises and
    falls since, and the present figure.

    ``changes`` gives every booking's successive states (``source_file`` tells
    their order).  A booking that moves to another month falls in one and rises
    in the other.
    """
    counts = (F.col("booking_status") == "confirmed") & F.col("booking_date").isNotNull()
    states = changes.select(
        "booking_id", "source_file", F.when(counts, month_start("booking_date")).alias("month"),
        F.when(counts, F.col("total_amount")).otherwise(F.lit(0)).cast("decimal(20,2)").alias("amount"),
    )
    by_file = Window.partitionBy("booking_id").orderBy("source_file")
    states = states.select(
        "month", "amount", F.lag("month").over(by_file).alias("old_month"), F.lag("amount").over(by_file).alias("old_amount"),
        F.lead("amount").over(by_file).isNull().alias("is_last"),
    )
    zero = F.lit(0).cast("decimal(20,2)")
    first, same = F.col("old_amount").isNull(), F.col("old_month").eqNullSafe(F.col("month"))
    here = F.struct(
        F.col("month"), F.when(first, F.col("amount")).otherwise(zero).alias("first"),
        F.when(first, zero).otherwise(F.col("amount") - F.when(same, F.col("old_amount")).otherwise(zero)).cast("decimal(22,2)").alias("move"),
        F.when(F.col("is_last"), F.col("amount")).otherwise(zero).alias("now"),
    )
    there = F.struct(
        F.when(~same, F.col("old_month")).alias("month"), zero.alias("first"), (-F.col("old_amount")).cast("decimal(22,2)").alias("move"), zero.alias("now")
    )
    moves = states.select(F.explode(F.array(here, there)).alias("m")).select("m.*").filter("month is not null")

    def total(value) -> F.Column:
        return F.sum(value).cast("decimal(30,2)")

    return moves.groupBy("month").agg(
        total("first").alias("revenue_first"), total(F.greatest("move", F.lit(0))).alias("revenue_gained"),
        total(F.greatest(-F.col("move"), F.lit(0))).alias("revenue_lost"), total("now").alias("revenue_now"),
    )


def run_rental_revenue_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revenue_bridge(run_silver_bookings_changes(spark, sf_dir))


RENTAL_REVENUE_BRIDGE_SQL = f"""
with s as (select booking_id, source_file, booking_status = 'confirmed' and booking_date is not null as counts,
                  cast(date_trunc('month', booking_date) as date) as month, total_amount from ({SILVER_BOOKINGS_CHANGES_SQL})),
n as (select *, row_number() over (partition by booking_id order by source_file) as i,
             count(*) over (partition by booking_id) as last from s),
months as (select distinct booking_id, month from s where counts),
-- every state of a booking in every month it ever counts in
g as (select m.month, n.booking_id, n.i, n.last, case when n.counts and n.month = m.month then n.total_amount else 0 end as amount
      from months m join n using (booking_id)),
d as (select *, amount - lag(amount) over (partition by booking_id, month order by i) as move from g)
select month, cast(sum(amount) filter (i = 1) as decimal(30,2)) as revenue_first,
       cast(coalesce(sum(move) filter (move > 0), 0) as decimal(30,2)) as revenue_gained,
       cast(coalesce(-sum(move) filter (move < 0), 0) as decimal(30,2)) as revenue_lost,
       cast(sum(amount) filter (i = last) as decimal(30,2)) as revenue_now
from d group by month
"""

# --- what the incremental loads left out ---------------------------------------------

PARENTS = {"listings": ("host_id", "hosts"), "bookings": ("listing_id", "listings")}


def drop_file_report(rows: DataFrame, parents: DataFrame | None = None, foreign_key: str | None = None) -> DataFrame:
    """Per dropped file: rows delivered, repeated, undated, late and left out by
    the incremental load, and rows whose ``foreign_key`` is in no ``parents``
    row.

    A row is late if a row of an earlier file is as new or newer.  The first
    file is loaded whole, so nothing of it is left out.
    """
    newest = rows.groupBy("source_file").agg(F.max("created_at").alias("newest"))
    order = Window.orderBy("source_file")  # one row per file
    marks = newest.select(
        "source_file", F.max("newest").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("mark"),
        (F.row_number().over(order) == 1).alias("is_first"),
    )
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    orphaned = F.lit(False)
    if parents is not None:
        ids = parents.select(F.col(foreign_key).alias("_parent")).filter("_parent is not null").distinct()
        distinct = distinct.join(ids, F.col(foreign_key) == F.col("_parent"), "left")
        orphaned = F.col(foreign_key).isNotNull() & F.col("_parent").isNull()

    def copies(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(F.lit(0).cast("long")))

    counted = distinct.join(marks, "source_file").groupBy("source_file", "is_first").agg(
        F.sum("copies").alias("rows_delivered"), F.sum(F.col("copies") - 1).alias("rows_repeated"),
        copies(F.col("created_at").isNull()).alias("rows_undated"), copies(F.col("created_at") <= F.col("mark")).alias("rows_late"),
        copies(orphaned).alias("rows_orphaned"),
    )
    left_out = F.when(F.col("is_first"), F.lit(0).cast("long")).otherwise(F.col("rows_undated") + F.col("rows_late"))
    return counted.select(
        "source_file", "rows_delivered", "rows_repeated", "rows_undated", "rows_late", left_out.alias("rows_left_out"), "rows_orphaned"
    )


def run_rental_drop_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the report of all dropped rental files as a table and return it."""
    tables = {k: spark.read.parquet(table_path(sf_dir, k)).select(*STAGING_COLUMNS[k]) for k in KEYS}
    path = run_dir(spark, "drop_file_report")
    for name, rows in tables.items():
        key, parent = PARENTS.get(name, (None, None))
        report = drop_file_report(rows, tables.get(parent), key)
        report.select(F.lit(name).alias("table_name"), "*").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _drop_file_sql(table: str) -> str:
    key, parent = PARENTS.get(table, (None, None))
    orphaned = f"count(*) filter ({key} is not null and {key} not in (select {key} from {parent} where {key} is not null))" if key else "0"
    return f"""
select '{table}' as table_name, t.source_file, count(*) as rows_delivered, count(*) - any_value(d.n) as rows_repeated,
       count(*) filter (created_at is null) as rows_undated, count(*) filter (created_at <= m.mark) as rows_late,
       case when any_value(m.i) = 1 then 0 else count(*) filter (created_at is null or created_at <= m.mark) end as rows_left_out,
       {orphaned} as rows_orphaned
from {table} t
join (select source_file, count(*) as n from (select distinct * from {table}) group by 1) d using (source_file)
join (select source_file, row_number() over (order by source_file) as i,
             max(max(created_at)) over (order by source_file rows between unbounded preceding and 1 preceding) as mark
      from {table} group by 1) m using (source_file)
group by t.source_file
"""


RENTAL_DROP_FILE_REPORT_SQL = " union all ".join(f"({_drop_file_sql(t)})" for t in KEYS)
