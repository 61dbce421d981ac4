"""Declared schemas of the raw inputs and the typed tables.

Declared schemas keep loads from guessing: a CSV read with one of these never
runs an inference pass and maps columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Trip file columns, in file order, as the raw extract carries them
# (timestamps still text).
TRIP_MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

RAW_TRIPS = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.StringType()),
        T.StructField("tpep_dropoff_datetime", T.StringType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", MONEY),
        T.StructField("ratecode_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
    ]
    + [T.StructField(c, MONEY) for c in TRIP_MONEY_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)

TYPED_TRIPS = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", MONEY),
        T.StructField("ratecode_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
    ]
    + [T.StructField(c, MONEY) for c in TRIP_MONEY_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)

# Raw trip-file header names that differ from the table's column names.
TRIP_HEADER_ALIASES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}

ZONES = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

HOSTS = T.StructType(
    [
        T.StructField("host_id", T.LongType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("host_since", T.DateType()),
        T.StructField("is_superhost", T.BooleanType()),
        T.StructField("response_rate", MONEY),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("accommodates", T.LongType()),
        T.StructField("bedrooms", T.LongType()),
        T.StructField("bathrooms", MONEY),
        T.StructField("price_per_night", MONEY),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

BOOKINGS = T.StructType(
    [
        T.StructField("booking_id", T.StringType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("booking_date", T.TimestampNTZType()),
        T.StructField("nights_booked", T.LongType()),
        T.StructField("booking_amount", MONEY),
        T.StructField("cleaning_fee", MONEY),
        T.StructField("service_fee", MONEY),
        T.StructField("booking_status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# The three staging tables of the rental warehouse, by name; the load adds
# ``source_file``.
STAGING = {"hosts": HOSTS, "listings": LISTINGS, "bookings": BOOKINGS}

STAGING_KEYS = {"hosts": "host_id", "listings": "listing_id", "bookings": "booking_id"}

ZIPCODES = T.StructType(
    [
        T.StructField("record_number", T.LongType()),
        T.StructField("zipcode", T.IntegerType()),
        T.StructField("zip_code_type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("xaxis", T.DoubleType()),
        T.StructField("yaxis", T.DoubleType()),
        T.StructField("zaxis", T.DoubleType()),
        T.StructField("world_region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("location_text", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("decommisioned", T.BooleanType()),
        T.StructField("tax_returns_filed", T.StringType()),
        T.StructField("estimated_population", T.LongType()),
        T.StructField("total_wages", T.LongType()),
        T.StructField("notes", T.StringType()),
    ]
)


def with_source_file(schema: T.StructType) -> T.StructType:
    """The staging schema plus the ``source_file`` column the load adds."""
    return T.StructType(list(schema.fields) + [T.StructField("source_file", T.StringType())])


def all_strings(schema: T.StructType) -> T.StructType:
    """The same column names, every one a string (for lenient CSV reads)."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
