"""Job-market dashboard figures: KPIs, top roles, the bubble map and salary
breakdowns.

Postings repeat as identical rows, so every figure first keeps one row per
``job_id``.  Each report de-duplicates only the columns it needs, so the
shuffle carries a few columns, not whole postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.latest import one_row_per_key
from strata.workspace import run_dir, table_path

TOP_ROLES = 10
# Relative rank error of the approximate quantiles: 1 / ACCURACY.
QUANTILE_ACCURACY = 10_000


def postings(df: DataFrame, *columns: str) -> DataFrame:
    """One row per job_id with the given columns (copies share every value)."""
    return one_row_per_key(df.select("job_id", *columns), "job_id")


def kpis(jobs: DataFrame) -> DataFrame:
    """Job count and the mean yearly and hourly salary (NULLs skipped)."""
    p = postings(jobs, "salary_year", "salary_hour")
    return p.agg(
        F.count(F.lit(1)).alias("job_count"),
        F.avg(F.col("salary_year").cast("double")).alias("avg_salary_year"),
        F.avg(F.col("salary_hour").cast("double")).alias("avg_salary_hour"),
    )


def top_roles(jobs: DataFrame, k: int = TOP_ROLES) -> DataFrame:
    """The ``k`` roles with most postings, ranked; ties by role name."""
    counts = (
        postings(jobs, "job_role")
        .filter(F.col("job_role").isNotNull())
        .groupBy("job_role")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )
    order = [F.desc("job_count"), F.asc("job_role")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "job_role", "job_count"
    )


def by_location(jobs: DataFrame) -> DataFrame:
    """Postings per exact (latitude, longitude); postings without both are left off."""
    return (
        postings(jobs, "latitude", "longitude")
        .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )


def role_country_salary(jobs: DataFrame) -> DataFrame:
    """Postings, postings with a yearly salary and its mean per (role, country)."""
    return (
        postings(jobs, "job_role", "country", "salary_year")
        .groupBy("job_role", "country")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count("salary_year").alias("with_salary"),
            F.avg(F.col("salary_year").cast("double")).alias("avg_salary_year"),
        )
    )


def salary_quantiles(jobs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile yearly salary per role.

    ``percentile_approx`` keeps a mergeable sketch per group, combined on the
    map side, so a role holding most postings does not gather them in one task.
    """
    p = postings(jobs, "job_role", "salary_year").filter(
        F.col("salary_year").isNotNull() & F.col("job_role").isNotNull()
    )
    s = F.col("salary_year").cast("double")
    return p.groupBy("job_role").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(s, 0.5, accuracy).alias("p50_salary"),
        F.percentile_approx(s, 0.9, accuracy).alias("p90_salary"),
    )


def dedup_postings(jobs: DataFrame) -> DataFrame:
    """One row per job_id, all columns unchanged."""
    return one_row_per_key(jobs, "job_id")


def read_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "job_postings"))


def run_jobs_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return kpis(read_jobs(spark, sf_dir))


def run_jobs_top_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_roles(read_jobs(spark, sf_dir))


def run_jobs_by_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    return by_location(read_jobs(spark, sf_dir))


def run_jobs_role_country_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return role_country_salary(read_jobs(spark, sf_dir))


def run_jobs_salary_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return salary_quantiles(read_jobs(spark, sf_dir))


def run_jobs_posting_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """De-duplicate the postings and write them as a table; return the table."""
    out = run_dir(spark, "job_postings_dedup")
    dedup_postings(read_jobs(spark, sf_dir)).write.parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB dialect) for the exact reports.

JOBS_KPIS_SQL = """
with p as (select distinct job_id, salary_year, salary_hour from job_postings)
select count(*) as job_count,
       avg(cast(salary_year as double)) as avg_salary_year,
       avg(cast(salary_hour as double)) as avg_salary_hour
from p
"""

JOBS_TOP_ROLES_SQL = """
with p as (select distinct job_id, job_role from job_postings where job_role is not null),
c as (select job_role, count(*) as job_count from p group by job_role)
select cast(row_number() over (order by job_count desc, job_role asc) as integer) as rank, job_role, job_count
from c order by job_count desc, job_role asc limit 10
"""

JOBS_BY_LOCATION_SQL = """
with p as (select distinct job_id, latitude, longitude from job_postings)
select latitude, longitude, count(*) as job_count from p
where latitude is not null and longitude is not null
group by latitude, longitude
"""

JOBS_ROLE_COUNTRY_SALARY_SQL = """
with p as (select distinct job_id, job_role, country, salary_year from job_postings)
select job_role, country, count(*) as postings, count(salary_year) as with_salary,
       avg(cast(salary_year as double)) as avg_salary_year
from p group by job_role, country
"""

JOBS_POSTING_DEDUP_SQL = "select distinct * from job_postings"


REMOTE_LOCATION = "Anywhere"  # how postings mark remote work


def remote_share(jobs: DataFrame) -> DataFrame:
    """Postings, remote postings and the remote share per role (NULL role its
    own group)."""
    remote = F.col("job_location") == F.lit(REMOTE_LOCATION)
    return (
        postings(jobs, "job_role", "job_location")
        .groupBy("job_role")
        .agg(F.count(F.lit(1)).alias("postings"), F.count_if(F.coalesce(remote, F.lit(False))).alias("remote"))
        .withColumn("remote_share", F.col("remote").cast("double") / F.col("postings").cast("double"))
    )


def run_jobs_remote_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    return remote_share(read_jobs(spark, sf_dir))


JOBS_REMOTE_SHARE_SQL = """
with p as (select distinct job_id, job_role, job_location from job_postings)
select job_role, count(*) as postings, count(*) filter (where job_location = 'Anywhere') as remote,
       cast(count(*) filter (where job_location = 'Anywhere') as double) / count(*) as remote_share
from p group by job_role
"""
