"""The rental warehouse: staging -> bronze -> silver -> gold, type 2
snapshots and data tests.

Layers
------
* staging: the three typed tables as loaded from CSV drops (hosts, listings,
  bookings), each row tagged with where it arrived (``_arrival``: source
  file, stored file, position) so ties between versions resolve to the
  later-arriving row.
* bronze: staging rows appended incrementally by ``created_at`` high-water
  mark, batch by batch in file-name order.
* silver: cleaned rows, one per key (latest ``created_at``, then latest
  arrival), upserted from bronze.
* gold: one big table (bookings with listing and host attributes, built by
  folding a list of left joins) and the booking fact table.
* snapshots: full version history per key (SCD type 2) from staging.

Every layer has a lazy DataFrame form (used by reports, so Catalyst optimizes
the whole chain) and a ``build_*`` form that persists the table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import (
    month_start,
    multiply,
    standard_status,
    tag_bands,
    trim_ws,
    wallclock_literal,
)
from strata.operators.history import apply_batch as apply_history_batch
from strata.operators.history import history
from strata.operators.incremental import append_observed, has_rows, replay_batches, store_mark, stored_mark
from strata.operators.latest import arrival_order, latest_per_key
from strata.operators.ordering import rank_rows
from strata.operators.quality import null_rows, orphans, repeated_values
from strata.operators.upsert import merge_latest
from strata.sinks.deltas import DeltaTable
from strata.sinks.tables import commit, committed_labels, current, current_version
from strata.workspace import run_dir, table_path

KEYS = {"hosts": "host_id", "listings": "listing_id", "bookings": "booking_id"}
LATEST = ["created_at", "_arrival"]

# Response-rate bands (percent) and nightly-price bands; upper bounds exclusive.
RESPONSE_BANDS = [(50, "low"), (90, "medium")]
RESPONSE_TOP = "high"
PRICE_BANDS = [(100, "low"), (200, "medium")]
PRICE_TOP = "high"

# Columns each snapshot keeps besides key and validity.
SNAPSHOT_COLUMNS = {
    "hosts": ["host_name", "host_since", "is_superhost", "response_rate"],
    "listings": ["host_id", "city", "price_per_night", "room_type"],
    "bookings": ["listing_id", "booking_status", "booking_amount", "nights_booked"],
}

SILVER_COLUMNS = {
    "hosts": [
        "host_id", "host_name", "host_since", "is_superhost", "response_rate", "response_quality", "created_at",
    ],
    "listings": [
        "listing_id", "host_id", "property_type", "room_type", "city", "country", "accommodates", "bedrooms",
        "bathrooms", "price_per_night", "price_category", "created_at",
    ],
    "bookings": [
        "booking_id", "listing_id", "booking_date", "nights_booked", "booking_amount", "cleaning_fee",
        "service_fee", "total_amount", "booking_status", "created_at",
    ],
}

# Deltas of the silver table before they are folded into its base.
MAX_DELTAS = 100

BOOKING_STATUSES = ("confirmed", "cancelled", "pending")


# --- staging ------------------------------------------------------------------


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """A staging table with each row's arrival position attached."""
    return spark.read.parquet(path).withColumn("_arrival", arrival_order())


def staging_of(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_staging(spark, table_path(sf_dir, name))


# --- silver rules -------------------------------------------------------------


def clean_hosts(rows: DataFrame) -> DataFrame:
    """Trimmed host name and the response-quality band."""
    return rows.withColumn("host_name", trim_ws("host_name")).withColumn(
        "response_quality", tag_bands("response_rate", RESPONSE_BANDS, RESPONSE_TOP)
    )


def clean_listings(rows: DataFrame) -> DataFrame:
    """Trimmed text columns and the price category."""
    for c in ("property_type", "room_type", "city", "country"):
        rows = rows.withColumn(c, trim_ws(c))
    return rows.withColumn("price_category", tag_bands("price_per_night", PRICE_BANDS, PRICE_TOP))


def valid_bookings(rows: DataFrame) -> DataFrame:
    """Bookings with a listing, positive nights and a non-negative amount."""
    return rows.filter(
        F.col("listing_id").isNotNull() & (F.col("nights_booked") > 0) & (F.col("booking_amount") >= 0)
    )


def clean_bookings(rows: DataFrame) -> DataFrame:
    """Validated bookings with a standard status and the total amount
    (amount plus both fees, a missing fee counting as 0)."""
    zero = F.lit(0).cast("decimal(18,2)")
    total = F.col("booking_amount") + F.coalesce("cleaning_fee", zero) + F.coalesce("service_fee", zero)
    return (
        valid_bookings(rows)
        .withColumn("booking_status", standard_status("booking_status"))
        .withColumn("total_amount", total.cast("decimal(20,2)"))
    )


CLEANERS = {"hosts": clean_hosts, "listings": clean_listings, "bookings": clean_bookings}


def silver(rows: DataFrame, kind: str, columns: list[str] | None = None) -> DataFrame:
    """One cleaned row per key: latest ``created_at`` (NULL lowest), then
    latest arrival.  Keeps ``_arrival`` for later merges.

    ``columns`` limits the kept columns (the key and ``created_at`` always
    stay): the winning row travels through the shuffle inside one struct,
    which the optimizer cannot prune, so callers needing few columns say so.
    """
    keep = SILVER_COLUMNS[kind]
    if columns is not None:
        wanted = set(columns) | {KEYS[kind], "created_at"}
        keep = [c for c in keep if c in wanted]
    cleaned = CLEANERS[kind](rows).select(*keep, "_arrival")
    return latest_per_key(cleaned, KEYS[kind], LATEST)


def public(df: DataFrame) -> DataFrame:
    """Drop bookkeeping columns (names starting with an underscore)."""
    return df.select(*[c for c in df.columns if not c.startswith("_")])


# --- gold -----------------------------------------------------------------------


@dataclass(frozen=True)
class JoinStep:
    """One left join of the wide table: attach ``columns`` of ``table`` where
    ``left_key`` equals the table's ``right_key``; ``created_at`` is renamed
    to ``<prefix>created_at``."""

    table: str
    left_key: str
    right_key: str
    columns: list[str] = field(default_factory=list)
    prefix: str = ""


OBT_JOINS = [
    JoinStep(
        "listings",
        "listing_id",
        "listing_id",
        ["host_id", "property_type", "room_type", "city", "country", "accommodates", "bedrooms", "bathrooms",
         "price_per_night", "price_category", "created_at"],
        "listing_",
    ),
    JoinStep(
        "hosts",
        "host_id",
        "host_id",
        ["host_name", "host_since", "is_superhost", "response_rate", "response_quality", "created_at"],
        "host_",
    ),
]

BOOKING_OBT_COLUMNS = [
    "booking_id", "listing_id", "booking_date", "nights_booked", "booking_amount", "cleaning_fee", "service_fee",
    "total_amount", "booking_status",
]


def one_big_table(bookings: DataFrame, dims: dict[str, DataFrame], joins: list[JoinStep] = OBT_JOINS) -> DataFrame:
    """Fold the list of left joins over the silver bookings.

    Right-hand keys are unique (silver keeps one row per key), so the result
    has one row per booking.  The dimensions are computed (latest row per
    key), so adaptive execution decides at run time: a small dimension is
    broadcast, a large one is joined by shuffle with skewed keys split (one
    listing may hold a large share of all bookings).
    """
    present = [c for c in BOOKING_OBT_COLUMNS if c in bookings.columns]
    wide = bookings.select(*present, F.col("created_at").alias("booking_created_at"))
    for step in joins:
        cols = [
            F.col(c).alias(f"{step.prefix}{c}" if c == "created_at" else c) for c in step.columns
        ]
        right = dims[step.table].select(F.col(step.right_key).alias("_rk"), *cols)
        wide = wide.join(right, F.col(step.left_key) == F.col("_rk"), "left").drop("_rk")
    return wide


FACT_COLUMNS = [
    "booking_id", "listing_id", "host_id", "booking_date", "nights_booked", "booking_amount", "cleaning_fee",
    "service_fee", "total_amount", "price_per_night",
]


def booking_fact(obt: DataFrame) -> DataFrame:
    """Keys, date and measures per booking plus the stay value at list price."""
    return obt.select(
        *FACT_COLUMNS,
        multiply(F.col("nights_booked"), F.col("price_per_night")).cast("decimal(38,2)").alias("stay_value"),
    )


# --- lazy layer chain (for reports) ---------------------------------------------


def silver_layer(spark: SparkSession, sf_dir: str, kind: str, columns: list[str] | None = None) -> DataFrame:
    """Silver rows of ``kind`` computed from staging through bronze, lazily."""
    bronze = replay_batches(staging_of(spark, sf_dir, kind))
    return silver(bronze, kind, columns)


OBT_BOOKING_RENAMES = {"booking_created_at": "created_at"}


def gold_obt_layer(spark: SparkSession, sf_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The wide table computed from staging, lazily.

    With ``columns`` only those wide-table columns are produced: each silver
    layer carries just what is asked for, and a join whose table contributes
    nothing is left out (right-hand keys are unique, so a left join that adds
    no column changes no row).
    """
    if columns is None:
        dims = {k: silver_layer(spark, sf_dir, k) for k in ("hosts", "listings")}
        return one_big_table(silver_layer(spark, sf_dir, "bookings"), dims)
    wanted = set(columns)
    steps = []
    need_hosts = any(f"{OBT_JOINS[1].prefix}{c}" in wanted if c == "created_at" else c in wanted for c in OBT_JOINS[1].columns)
    for i, step in enumerate(OBT_JOINS):
        out = [c for c in step.columns if (f"{step.prefix}{c}" if c == "created_at" else c) in wanted]
        if i == 0 and need_hosts and "host_id" not in out:
            out.append("host_id")
        if out:
            steps.append(JoinStep(step.table, step.left_key, step.right_key, out, step.prefix))
    dims = {s_.table: silver_layer(spark, sf_dir, s_.table, s_.columns) for s_ in steps}
    booking_cols = [OBT_BOOKING_RENAMES.get(c, c) for c in columns if OBT_BOOKING_RENAMES.get(c, c) in SILVER_COLUMNS["bookings"]]
    bookings = silver_layer(spark, sf_dir, "bookings", booking_cols + ["listing_id"])
    return one_big_table(bookings, dims, steps).select(*columns)


# --- persisted layers ---------------------------------------------------------------


class Warehouse:
    """Tables of one warehouse under ``root`` (bronze, silver, gold, snapshots,
    data-test failures).  Every build is idempotent: running it again on the
    same staging input leaves the same tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # bronze: append-only, high-water mark per table
    def build_bronze(self, kind: str, staging: DataFrame) -> DataFrame:
        target = self.path(f"bronze_{kind}")
        mark = stored_mark(self.spark, target, "created_at")
        kept = replay_batches(staging, initial_mark=mark, started=has_rows(self.spark, target))
        _, newest = append_observed(kept, target)
        if newest is not None and (mark is None or newest > mark):
            store_mark(self.spark, target, newest, T.TimestampNTZType())
        return self.spark.read.parquet(target)

    # silver: upsert of the bronze rows not yet consumed
    def build_silver(self, kind: str) -> DataFrame:
        bronze = self.spark.read.parquet(self.path(f"bronze_{kind}"))
        root = self.path(f"silver_{kind}")
        mark = stored_mark(self.spark, root, ts=None)
        incoming = bronze if mark is None else bronze.filter(F.col("created_at") > wallclock_literal(mark))
        stored = current(self.spark, root)
        cleaned = CLEANERS[kind](incoming).select(*SILVER_COLUMNS[kind], "_arrival")
        commit(merge_latest(stored, cleaned, KEYS[kind], LATEST), root)
        new_mark = bronze.agg(F.max("created_at")).collect()[0][0]
        if new_mark is not None and (mark is None or new_mark > mark):
            store_mark(self.spark, root, new_mark, T.TimestampNTZType())
        return current(self.spark, root)

    def silver_table(self, kind: str) -> DataFrame:
        return current(self.spark, self.path(f"silver_{kind}"))

    def build_gold(self) -> tuple[DataFrame, DataFrame]:
        dims = {k: self.silver_table(k) for k in ("hosts", "listings")}
        obt = one_big_table(self.silver_table("bookings"), dims)
        obt.write.mode("overwrite").parquet(self.path("gold_obt"))
        obt_t = self.spark.read.parquet(self.path("gold_obt"))
        booking_fact(obt_t).write.mode("overwrite").parquet(self.path("gold_fact"))
        return obt_t, self.spark.read.parquet(self.path("gold_fact"))

    def build_snapshot(self, kind: str, staging: DataFrame) -> DataFrame:
        root = self.path(f"dim_{kind}")
        apply_history_batch(self.spark, root, staging, KEYS[kind], SNAPSHOT_COLUMNS[kind])
        return current(self.spark, root)

    def run_data_tests(self) -> DataFrame:
        """The declared tests on the silver tables; failing rows are stored per
        test and the result has one row per test with its failure count."""
        s = {k: public(self.silver_table(k)) for k in KEYS}
        failing = data_test_failures(s["hosts"], s["listings"], s["bookings"])
        counts = []
        for name, rows in failing:
            out = self.path(f"test_failures/{name}")
            rows.write.mode("overwrite").parquet(out)
            counts.append(
                self.spark.read.parquet(out).agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(name).alias("test_name"), "failures"
                )
            )
        result = counts[0]
        for c in counts[1:]:
            result = result.unionByName(c)
        return result

    def refresh(self, staging: dict[str, DataFrame]) -> DataFrame:
        """Rebuild bronze, silver and gold from every staging row, replacing
        what they held, and set the incremental marks to the newest row, also
        downwards.  Returns the wide table."""
        for kind, rows in staging.items():
            target, root = self.path(f"bronze_{kind}"), self.path(f"silver_{kind}")
            rows.write.mode("overwrite").parquet(target)
            bronze = self.spark.read.parquet(target)
            commit(silver(bronze, kind), root)
            newest = bronze.agg(F.max("created_at")).first()[0]
            for table in (target, root):
                store_mark(self.spark, table, newest, T.TimestampNTZType())
        return self.build_gold()[0]

    def build(self, staging: dict[str, DataFrame], threads: int = 4) -> DataFrame:
        """Run every model in dependency order, then the data tests.

        Models of one layer do not depend on each other, so up to ``threads``
        of them run at once (Spark schedules their jobs side by side); a layer
        starts when the previous one has finished.  A failing data test is
        reported in the result, never raised.
        """
        kinds = ("hosts", "listings", "bookings")
        for kind, df in staging.items():
            df.createOrReplaceTempView(f"stg_{kind}")

        def layer(fn) -> None:
            with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
                list(pool.map(fn, kinds))

        layer(lambda kind: self.build_bronze(kind, staging[kind]))
        layer(self.build_silver)
        for kind in kinds:
            public(self.silver_table(kind)).createOrReplaceTempView(f"silver_{kind}_current")
        valid_bookings(self.spark.table("stg_bookings")).createOrReplaceTempView("bookings_validated")
        self.build_gold()
        layer(lambda kind: self.build_snapshot(kind, staging[kind]))
        return self.run_data_tests()


def data_test_failures(hosts: DataFrame, listings: DataFrame, bookings: DataFrame) -> list[tuple[str, DataFrame]]:
    """Failing rows of the eight declared tests, by test name.

    ``unique`` fails once per repeated non-NULL value, ``not_null`` once per
    NULL row, ``relationships`` once per child row whose non-NULL id has no
    parent.
    """
    return [
        ("unique_silver_hosts_host_id", repeated_values(hosts, "host_id")),
        ("not_null_silver_hosts_host_id", null_rows(hosts, "host_id")),
        ("unique_silver_listings_listing_id", repeated_values(listings, "listing_id")),
        ("not_null_silver_listings_listing_id", null_rows(listings, "listing_id")),
        ("unique_silver_bookings_booking_id", repeated_values(bookings, "booking_id")),
        ("not_null_silver_bookings_booking_id", null_rows(bookings, "booking_id")),
        ("relationships_silver_listings_host_id", orphans(listings, hosts, "host_id")),
        ("relationships_silver_bookings_listing_id", orphans(bookings, listings, "listing_id")),
    ]


# --- reports ------------------------------------------------------------------------


def host_revenue(obt: DataFrame) -> DataFrame:
    """Revenue, bookings and nights per host, ranked by revenue."""
    per_host = obt.groupBy("host_id").agg(
        F.max("host_name").alias("host_name"),
        F.count(F.lit(1)).alias("bookings"),
        F.sum("nights_booked").alias("nights"),
        F.sum("total_amount").cast("decimal(30,2)").alias("revenue"),
    )
    return rank_rows(per_host, [F.desc("revenue"), F.asc_nulls_last("host_id")]).select(
        "rank", "host_id", "host_name", "bookings", "nights", "revenue"
    )


def confirmed_with_month(obt: DataFrame) -> DataFrame:
    return obt.filter((F.col("booking_status") == "confirmed") & F.col("booking_date").isNotNull()).withColumn(
        "month", month_start("booking_date")
    )


def listing_occupancy(obt: DataFrame) -> DataFrame:
    """Booked nights and revenue per listing and month (confirmed bookings)."""
    return (
        confirmed_with_month(obt)
        .groupBy("listing_id", "month")
        .agg(
            F.max("city").alias("city"),
            F.count(F.lit(1)).alias("bookings"),
            F.sum("nights_booked").alias("nights"),
            F.sum("total_amount").cast("decimal(30,2)").alias("revenue"),
        )
        .select("listing_id", "month", "city", "bookings", "nights", "revenue")
    )


def monthly_bookings(obt: DataFrame) -> DataFrame:
    """Confirmed bookings and revenue per booking month and country."""
    return (
        confirmed_with_month(obt)
        .groupBy("month", "country")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("total_amount").cast("decimal(30,2)").alias("revenue"))
    )


def city_price_bands(listings: DataFrame) -> DataFrame:
    """Listings and mean nightly price per (city, price category)."""
    return listings.groupBy("city", "price_category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.col("price_per_night").cast("double")).alias("avg_price"),
    )


# --- query entry points -----------------------------------------------------------

STAGING_COLUMNS = {
    "hosts": ["host_id", "host_name", "host_since", "is_superhost", "response_rate", "created_at", "source_file"],
    "listings": [
        "listing_id", "host_id", "property_type", "room_type", "city", "country", "accommodates", "bedrooms",
        "bathrooms", "price_per_night", "created_at", "source_file",
    ],
    "bookings": [
        "booking_id", "listing_id", "booking_date", "nights_booked", "booking_amount", "cleaning_fee",
        "service_fee", "booking_status", "created_at", "source_file",
    ],
}


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, run_dir(spark, name))


def _bronze(kind: str):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        wh = _warehouse(spark, f"bronze_{kind}")
        return wh.build_bronze(kind, staging_of(spark, sf_dir, kind)).select(*STAGING_COLUMNS[kind])

    run.__name__ = f"run_bronze_{kind}"
    run.__doc__ = f"Append staging {kind} to a new bronze table batch by batch; return the table."
    return run


run_bronze_hosts = _bronze("hosts")
run_bronze_listings = _bronze("listings")
run_bronze_bookings = _bronze("bookings")


def _silver(kind: str):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        wh = _warehouse(spark, f"silver_{kind}")
        wh.build_bronze(kind, staging_of(spark, sf_dir, kind))
        return public(wh.build_silver(kind)).select(*SILVER_COLUMNS[kind])

    run.__name__ = f"run_silver_{kind}"
    run.__doc__ = f"Build bronze and upsert silver {kind}; return the silver table."
    return run


run_silver_hosts = _silver("hosts")
run_silver_listings = _silver("listings")
run_silver_bookings = _silver("bookings")


def _built_warehouse(spark: SparkSession, sf_dir: str, name: str) -> Warehouse:
    """A new warehouse with bronze and silver built from the input tables
    (the three tables' chains run side by side)."""
    wh = _warehouse(spark, name)

    def chain(kind: str) -> None:
        wh.build_bronze(kind, staging_of(spark, sf_dir, kind))
        wh.build_silver(kind)

    with ThreadPoolExecutor(max_workers=3) as pool:
        list(pool.map(chain, ("hosts", "listings", "bookings")))
    return wh


def write_gold(spark: SparkSession, sf_dir: str, root: str) -> tuple[str, str]:
    """Write the wide table and the fact table from the lazy layer chain.

    Staging to silver stays one optimized plan (no intermediate tables); the
    wide table is written once and the fact table is derived from it.
    """
    obt_path, fact_path = f"{root}/gold_obt", f"{root}/gold_fact"
    gold_obt_layer(spark, sf_dir).write.parquet(obt_path)
    booking_fact(spark.read.parquet(obt_path)).write.parquet(fact_path)
    return obt_path, fact_path


def run_gold_obt(spark: SparkSession, sf_dir: str) -> DataFrame:
    obt_path, _ = write_gold(spark, sf_dir, run_dir(spark, "gold"))
    return spark.read.parquet(obt_path)


def run_gold_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, fact_path = write_gold(spark, sf_dir, run_dir(spark, "gold"))
    return spark.read.parquet(fact_path)


def _snapshot(kind: str):
    def run(spark: SparkSession, sf_dir: str) -> DataFrame:
        wh = _warehouse(spark, f"dim_{kind}")
        dim = wh.build_snapshot(kind, staging_of(spark, sf_dir, kind))
        return dim.select(KEYS[kind], "valid_from", "valid_to", "is_current", *SNAPSHOT_COLUMNS[kind])

    run.__name__ = f"run_dim_{kind}"
    run.__doc__ = f"Build the {kind} type 2 snapshot; return its rows."
    return run


run_dim_hosts = _snapshot("hosts")
run_dim_listings = _snapshot("listings")
run_dim_bookings = _snapshot("bookings")


def batch_names(staging: DataFrame, batch_col: str = "source_file") -> list[str]:
    """Distinct batch names in ascending order (one per file: metadata-sized)."""
    return [r[0] for r in staging.select(batch_col).distinct().orderBy(batch_col).collect()]


def replay_host_history(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Merge host files one at a time, in name order, into the stored host
    history at ``root``, writing the history after each file.

    Each version records the file it applied, so a run stopped midway
    resumes with the next file; replaying an applied file changes nothing.
    """
    done = committed_labels(spark, root)
    state = current_version(spark, root)
    for name in batch_names(staging):
        if name in done:
            continue
        batch = staging.filter(F.col("source_file") == name)
        state = apply_history_batch(
            spark, root, batch, "host_id", SNAPSHOT_COLUMNS["hosts"], stored=state, label=name
        )
    return spark.read.parquet(state[1])


def run_dim_hosts_batch_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = run_dir(spark, "dim_hosts_replay")
    dim = replay_host_history(spark, staging_of(spark, sf_dir, "hosts"), root)
    return dim.select("host_id", "valid_from", "valid_to", "is_current", *SNAPSHOT_COLUMNS["hosts"])


def replay_booking_upserts(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Upsert booking files one at a time, in name order, into the silver
    table at ``root``, which is up to date after each file.

    A file is stored as a delta labelled with its name, so it costs the same
    however large the table is, and a stopped run resumes with the next file.
    A stored row is replaced only by a later ``created_at`` or a tie from a
    later-arriving row, so applying a file again changes nothing.
    """
    table = DeltaTable(spark, root, "booking_id", LATEST)
    cleaned = clean_bookings(staging).select(*SILVER_COLUMNS["bookings"], "_arrival", F.col("source_file").alias("batch"))
    names = [n for n in batch_names(staging) if n not in table.labels]
    path = run_dir(spark, "booking_batches")
    cleaned.filter(F.col("batch").isin(names)).write.partitionBy("batch").parquet(path)
    # Deals the rows to their files once, so that no batch scans all of them.
    batches = spark.read.schema(cleaned.withColumn("batch", F.col("batch").cast("string")).schema).parquet(path)
    for name in names:
        table.add(batches.filter(F.col("batch") == name).drop("batch"), label=name)
        if len(table.parts) > MAX_DELTAS:
            table.compact()
    return table.read()


def run_silver_bookings_batch_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = run_dir(spark, "silver_bookings_replay")
    silver_table = replay_booking_upserts(spark, staging_of(spark, sf_dir, "bookings"), root)
    return public(silver_table).select(*SILVER_COLUMNS["bookings"])


def full_refresh_bookings(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Rebuild silver bookings from every staging row, replacing the table and
    resetting its incremental mark to the newest row rebuilt."""
    rebuilt = silver(staging, "bookings")
    commit(rebuilt, root)
    store_mark(spark, root, staging.agg(F.max("created_at")).first()[0], T.TimestampNTZType())
    return current(spark, root)


def run_rental_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = run_dir(spark, "silver_bookings_refresh")
    out = full_refresh_bookings(spark, staging_of(spark, sf_dir, "bookings"), root)
    return public(out).select(*SILVER_COLUMNS["bookings"])


def run_rental_data_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _built_warehouse(spark, sf_dir, "data_tests").run_data_tests()


def run_rental_warehouse_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = _warehouse(spark, "warehouse")
    staging = {k: staging_of(spark, sf_dir, k) for k in ("hosts", "listings", "bookings")}
    return wh.build(staging)


def run_rental_warehouse_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the warehouse incrementally, then refresh it; return the wide table."""
    wh = _built_warehouse(spark, sf_dir, "warehouse_refresh")
    return wh.refresh({k: staging_of(spark, sf_dir, k) for k in KEYS})


def status_flow(dim: DataFrame) -> DataFrame:
    """Moves between booking statuses: stays in ``from_status`` followed by
    ``to_status`` (NULL: still there) and their mean length in hours.

    Versions without a status are left out; consecutive versions of the same
    status are one stay.
    """
    versions = dim.select("booking_id", "valid_from", standard_status("booking_status").alias("status")).filter("status is not null")
    of_booking = Window.partitionBy("booking_id").orderBy("valid_from")
    stays = versions.withColumn("before", F.lag("status").over(of_booking)).filter("before is null or before != status")
    moved = stays.select(
        F.col("status").alias("from_status"), F.lead("status").over(of_booking).alias("to_status"),
        F.timestamp_diff("MICROSECOND", F.col("valid_from"), F.lead("valid_from").over(of_booking)).alias("length"),
    )
    return moved.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("stays"), (F.avg("length") / 3.6e9).alias("avg_hours")
    )


def run_rental_booking_status_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    return status_flow(run_dim_bookings(spark, sf_dir))


def run_rental_host_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    cols = ["host_id", "host_name", "nights_booked", "total_amount"]
    return host_revenue(gold_obt_layer(spark, sf_dir, cols))


def run_rental_listing_occupancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    cols = ["listing_id", "booking_date", "booking_status", "nights_booked", "total_amount", "city"]
    return listing_occupancy(gold_obt_layer(spark, sf_dir, cols))


def run_rental_monthly_bookings(spark: SparkSession, sf_dir: str) -> DataFrame:
    cols = ["booking_date", "booking_status", "total_amount", "country"]
    return monthly_bookings(gold_obt_layer(spark, sf_dir, cols))


def run_rental_city_price_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    return city_price_bands(silver_layer(spark, sf_dir, "listings", ["city", "price_category", "price_per_night"]))


# Reference SQL (DuckDB dialect, tables as views under their names).  Stored
# position is the row's ordinal in the table scan.


def _bronze_sql(table: str) -> str:
    return f"""
with s as (select * from {table}),
b as (select source_file, max(created_at) as batch_max from s group by source_file),
m as (select source_file, max(batch_max) over (order by source_file rows between unbounded preceding and 1 preceding) as mark from b)
select s.* from s join m using (source_file)
where m.mark is null or s.created_at > m.mark
"""


BRONZE_HOSTS_SQL = _bronze_sql("hosts")
BRONZE_LISTINGS_SQL = _bronze_sql("listings")
BRONZE_BOOKINGS_SQL = _bronze_sql("bookings")


def _latest_sql(table: str, key: str, select_list: str, where: str = "true", from_bronze: bool = True) -> str:
    source = f"({_bronze_sql('p')})" if from_bronze else "p"
    return f"""
with p as (select *, row_number() over () as pos from {table}),
r as (select * from {source} x where {where}),
ranked as (select *, row_number() over (partition by {key} order by created_at desc nulls last,
                                        source_file desc, pos desc) as rn from r)
select {select_list} from ranked where rn = 1
"""


_SILVER_HOSTS_SELECT = """host_id, regexp_replace(host_name, '^[ \\t]+|[ \\t]+$', '', 'g') as host_name, host_since,
  is_superhost, response_rate,
  case when response_rate is null then null when response_rate < 50 then 'low'
       when response_rate < 90 then 'medium' else 'high' end as response_quality, created_at"""

_SILVER_LISTINGS_SELECT = """listing_id, host_id,
  regexp_replace(property_type, '^[ \\t]+|[ \\t]+$', '', 'g') as property_type,
  regexp_replace(room_type, '^[ \\t]+|[ \\t]+$', '', 'g') as room_type,
  regexp_replace(city, '^[ \\t]+|[ \\t]+$', '', 'g') as city,
  regexp_replace(country, '^[ \\t]+|[ \\t]+$', '', 'g') as country,
  accommodates, bedrooms, bathrooms, price_per_night,
  case when price_per_night is null then null when price_per_night < 100 then 'low'
       when price_per_night < 200 then 'medium' else 'high' end as price_category, created_at"""

_SILVER_BOOKINGS_SELECT = """booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee,
  service_fee, cast(booking_amount + coalesce(cleaning_fee, 0) + coalesce(service_fee, 0) as decimal(20,2)) as total_amount,
  lower(regexp_replace(booking_status, '^[ \\t]+|[ \\t]+$', '', 'g')) as booking_status, created_at"""

_VALID_BOOKING = "listing_id is not null and nights_booked > 0 and booking_amount >= 0"

SILVER_HOSTS_SQL = _latest_sql("hosts", "host_id", _SILVER_HOSTS_SELECT)
SILVER_LISTINGS_SQL = _latest_sql("listings", "listing_id", _SILVER_LISTINGS_SELECT)
SILVER_BOOKINGS_SQL = _latest_sql("bookings", "booking_id", _SILVER_BOOKINGS_SELECT, _VALID_BOOKING)
RENTAL_FULL_REFRESH_SQL = _latest_sql(
    "bookings", "booking_id", _SILVER_BOOKINGS_SELECT, _VALID_BOOKING, from_bronze=False
)
SILVER_BOOKINGS_BATCH_REPLAY_SQL = RENTAL_FULL_REFRESH_SQL


def _dim_sql(table: str, key: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    return f"""
with p as (select *, row_number() over () as pos from {table}),
v as (select *, row_number() over (partition by {key}, created_at order by source_file desc, pos desc) as rn
      from p where created_at is not null)
select {key}, created_at as valid_from,
       lead(created_at) over (partition by {key} order by created_at) as valid_to,
       lead(created_at) over (partition by {key} order by created_at) is null as is_current, {c}
from v where rn = 1
"""


DIM_HOSTS_SQL = _dim_sql("hosts", "host_id", SNAPSHOT_COLUMNS["hosts"])
DIM_LISTINGS_SQL = _dim_sql("listings", "listing_id", SNAPSHOT_COLUMNS["listings"])
DIM_BOOKINGS_SQL = _dim_sql("bookings", "booking_id", SNAPSHOT_COLUMNS["bookings"])
DIM_HOSTS_BATCH_REPLAY_SQL = DIM_HOSTS_SQL

GOLD_OBT_SQL = f"""
with b as ({SILVER_BOOKINGS_SQL}), l as ({SILVER_LISTINGS_SQL}), h as ({SILVER_HOSTS_SQL})
select b.booking_id, b.listing_id, b.booking_date, b.nights_booked, b.booking_amount, b.cleaning_fee, b.service_fee,
       b.total_amount, b.booking_status, b.created_at as booking_created_at,
       l.host_id, l.property_type, l.room_type, l.city, l.country, l.accommodates, l.bedrooms, l.bathrooms,
       l.price_per_night, l.price_category, l.created_at as listing_created_at,
       h.host_name, h.host_since, h.is_superhost, h.response_rate, h.response_quality, h.created_at as host_created_at
from b left join l on b.listing_id = l.listing_id left join h on l.host_id = h.host_id
"""

GOLD_FACT_SQL = f"""
select booking_id, listing_id, host_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee,
       total_amount, price_per_night, cast(round(nights_booked * price_per_night, 2) as decimal(38,2)) as stay_value
from ({GOLD_OBT_SQL})
"""

def _refreshed(sql: str) -> str:
    """The same layers computed from all staging rows instead of bronze."""
    return sql.replace(_bronze_sql("p"), "select * from p")


RENTAL_WAREHOUSE_REFRESH_SQL = _refreshed(GOLD_OBT_SQL)

RENTAL_BOOKING_STATUS_FLOW_SQL = f"""
with v as (select booking_id, valid_from, lower(trim(booking_status, ' \t')) as status from ({DIM_BOOKINGS_SQL})),
s as (select * from v where status is not null
      qualify status is distinct from lag(status) over (partition by booking_id order by valid_from)),
m as (select status as from_status, lead(status) over w as to_status,
             date_diff('microsecond', valid_from, lead(valid_from) over w) / 3.6e9 as hours
      from s window w as (partition by booking_id order by valid_from))
select from_status, to_status, count(*) as stays, avg(hours) as avg_hours from m group by all
"""

RENTAL_HOST_REVENUE_SQL = f"""
with g as ({GOLD_OBT_SQL}),
h as (select host_id, max(host_name) as host_name, count(*) as bookings, sum(nights_booked) as nights,
             sum(total_amount) as revenue from g group by host_id)
select cast(row_number() over (order by revenue desc, host_id asc nulls last) as integer) as rank, * from h
"""

RENTAL_LISTING_OCCUPANCY_SQL = f"""
with g as ({GOLD_OBT_SQL})
select listing_id, cast(date_trunc('month', booking_date) as date) as month, max(city) as city, count(*) as bookings,
       sum(nights_booked) as nights, sum(total_amount) as revenue
from g where booking_status = 'confirmed' and booking_date is not null group by 1, 2
"""

RENTAL_MONTHLY_BOOKINGS_SQL = f"""
with g as ({GOLD_OBT_SQL})
select cast(date_trunc('month', booking_date) as date) as month, country, count(*) as bookings,
       sum(total_amount) as revenue
from g where booking_status = 'confirmed' and booking_date is not null group by 1, 2
"""

RENTAL_CITY_PRICE_BANDS_SQL = f"""
with l as ({SILVER_LISTINGS_SQL})
select city, price_category, count(*) as listings, avg(cast(price_per_night as double)) as avg_price
from l group by 1, 2
"""

RENTAL_DATA_TESTS_SQL = f"""
with h as ({SILVER_HOSTS_SQL}), l as ({SILVER_LISTINGS_SQL}), b as ({SILVER_BOOKINGS_SQL})
select 'unique_silver_hosts_host_id' as test_name,
       (select count(*) from (select host_id from h where host_id is not null group by 1 having count(*) > 1)) as failures
union all select 'not_null_silver_hosts_host_id', (select count(*) from h where host_id is null)
union all select 'unique_silver_listings_listing_id',
       (select count(*) from (select listing_id from l where listing_id is not null group by 1 having count(*) > 1))
union all select 'not_null_silver_listings_listing_id', (select count(*) from l where listing_id is null)
union all select 'unique_silver_bookings_booking_id',
       (select count(*) from (select booking_id from b where booking_id is not null group by 1 having count(*) > 1))
union all select 'not_null_silver_bookings_booking_id', (select count(*) from b where booking_id is null)
union all select 'relationships_silver_listings_host_id',
       (select count(*) from l where host_id is not null and host_id not in (select host_id from h where host_id is not null))
union all select 'relationships_silver_bookings_listing_id',
       (select count(*) from b where listing_id is not null
          and listing_id not in (select listing_id from l where listing_id is not null))
"""

RENTAL_WAREHOUSE_BUILD_SQL = RENTAL_DATA_TESTS_SQL


def price_history(dim: DataFrame) -> DataFrame:
    """Per listing: number of versions, number of nightly-price changes
    between consecutive versions, first price and current price.

    Consecutive versions are paired by an equi-join on (listing, end of one
    interval = start of the next) instead of a window, so the work spreads
    over (listing, time) pairs even when one listing has most versions.
    """
    prev = dim.filter(F.col("valid_to").isNotNull()).select(
        "listing_id", F.col("valid_to").alias("_t"), F.col("price_per_night").alias("_p0")
    )
    nxt = dim.select("listing_id", F.col("valid_from").alias("_t"), F.col("price_per_night").alias("_p1"))
    changes = (
        prev.join(nxt, ["listing_id", "_t"])
        .filter(~F.col("_p0").eqNullSafe(F.col("_p1")))
        .groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("price_changes"))
    )
    per_listing = dim.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("price_per_night", "valid_from").alias("first_price"),
        F.max_by("price_per_night", "valid_from").alias("current_price"),
    )
    return per_listing.join(changes, "listing_id", "left").select(
        "listing_id",
        "versions",
        F.coalesce("price_changes", F.lit(0)).cast("bigint").alias("price_changes"),
        "first_price",
        "current_price",
    )


def run_rental_listing_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    dim = history(staging_of(spark, sf_dir, "listings"), "listing_id", SNAPSHOT_COLUMNS["listings"])
    return price_history(dim)


RENTAL_LISTING_PRICE_HISTORY_SQL = f"""
with d as ({DIM_LISTINGS_SQL}),
c as (select listing_id, valid_from, price_per_night,
             lag(price_per_night) over (partition by listing_id order by valid_from) as prev_price,
             row_number() over (partition by listing_id order by valid_from) as rn from d)
select listing_id, count(*) as versions,
       count(*) filter (where rn > 1 and prev_price is distinct from price_per_night) as price_changes,
       arg_min_null(price_per_night, valid_from) as first_price,
       arg_max_null(price_per_night, valid_from) as current_price
from c group by listing_id
"""
