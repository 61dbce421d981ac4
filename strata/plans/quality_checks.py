"""Data-quality reports on the rental staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import standard_status
from strata.operators.quality import null_rows, orphans, primary_key_breaks, repeated_values, rule_breaks
from strata.plans.rental import BOOKING_STATUSES
from strata.workspace import table_path


def _t(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def booking_rules() -> list:
    """Source rules for bookings, in report order (a NULL value breaks its rule)."""
    return [
        ("listing_present", F.col("listing_id").isNotNull()),
        ("nights_positive", F.col("nights_booked") > 0),
        ("amount_non_negative", F.col("booking_amount") >= 0),
        ("date_present", F.col("booking_date").isNotNull()),
        ("status_known", standard_status("booking_status").isin(*BOOKING_STATUSES)),
    ]


def run_dq_primary_key_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return primary_key_breaks(_t(spark, sf_dir, "hosts"), "host_id")


def run_dq_primary_key_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return primary_key_breaks(_t(spark, sf_dir, "listings"), "listing_id")


def run_dq_unique_bookings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repeated_values(_t(spark, sf_dir, "bookings"), "booking_id")


def run_dq_not_null_listing_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    return null_rows(_t(spark, sf_dir, "listings"), "host_id").select(
        "listing_id", "host_id", "city", "price_per_night", "created_at", "source_file"
    )


def run_dq_relationships_bookings_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return orphans(_t(spark, sf_dir, "bookings"), _t(spark, sf_dir, "listings"), "listing_id").select(
        "booking_id", "listing_id", "booking_date", "booking_amount", "created_at", "source_file"
    )


def run_dq_relationships_listings_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return orphans(_t(spark, sf_dir, "listings"), _t(spark, sf_dir, "hosts"), "host_id").select(
        "listing_id", "host_id", "city", "created_at", "source_file"
    )


def run_dq_source_rules_bookings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rule_breaks(_t(spark, sf_dir, "bookings"), booking_rules()).select(
        "booking_id", "listing_id", "nights_booked", "booking_amount", "booking_status", "source_file", "broken"
    )


# Reference SQL (DuckDB dialect) for the checks.

DQ_PRIMARY_KEY_HOSTS_SQL = """
select host_id, count(*) as rows from hosts group by host_id having host_id is null or count(*) > 1
"""

DQ_PRIMARY_KEY_LISTINGS_SQL = """
select listing_id, count(*) as rows from listings group by listing_id having listing_id is null or count(*) > 1
"""

DQ_UNIQUE_BOOKINGS_SQL = """
select booking_id, count(*) as rows from bookings where booking_id is not null group by booking_id having count(*) > 1
"""

DQ_NOT_NULL_LISTING_HOST_SQL = """
select listing_id, host_id, city, price_per_night, created_at, source_file from listings where host_id is null
"""

DQ_RELATIONSHIPS_BOOKINGS_LISTINGS_SQL = """
select booking_id, listing_id, booking_date, booking_amount, created_at, source_file from bookings b
where listing_id is not null and not exists (select 1 from listings l where l.listing_id = b.listing_id)
"""

DQ_RELATIONSHIPS_LISTINGS_HOSTS_SQL = """
select listing_id, host_id, city, created_at, source_file from listings l
where host_id is not null and not exists (select 1 from hosts h where h.host_id = l.host_id)
"""

DQ_SOURCE_RULES_BOOKINGS_SQL = """
with b as (
  select booking_id, listing_id, nights_booked, booking_amount, booking_status, source_file,
         list_filter([
           case when listing_id is null then 'listing_present' end,
           case when coalesce(nights_booked > 0, false) = false then 'nights_positive' end,
           case when coalesce(booking_amount >= 0, false) = false then 'amount_non_negative' end,
           case when booking_date is null then 'date_present' end,
           case when coalesce(lower(regexp_replace(booking_status, '^[ \\t]+|[ \\t]+$', '', 'g'))
                              in ('confirmed', 'cancelled', 'pending'), false) = false then 'status_known' end
         ], lambda x: x is not null) as broken
  from bookings
)
select * from b where len(broken) > 0
"""
