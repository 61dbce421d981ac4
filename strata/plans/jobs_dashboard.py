"""The tables behind the jobs dashboard.

The dashboard filters by role, country and month.  Its figures are worked out
once for every selection, so showing one needs no raw postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import month_start
from strata.plans.jobs import by_location, postings, top_roles
from strata.sinks.tables import commit, current
from strata.workspace import run_dir, table_path

CHOICES = {"job_role": "all_roles", "country": "all_countries", "month": "all_months"}


def dashboard_figures(jobs: DataFrame) -> DataFrame:
    """Postings and mean salaries for every selection of role, country and month.

    A flag of ``CHOICES`` is true where that value is left open; a fixed value
    can be NULL, which stands for the postings without one.  The selection with
    everything open is there even without postings.
    """
    figures = [
        F.count(F.lit(1)).alias("postings"), F.avg(F.col("salary_year").cast("double")).alias("avg_salary_year"),
        F.avg(F.col("salary_hour").cast("double")).alias("avg_salary_hour"),
    ]
    rows = postings(jobs, "job_role", "country", "posted_at", "salary_year", "salary_hour").withColumn("month", month_start("posted_at"))
    is_open = [(F.grouping(c) == 1).alias(flag) for c, flag in CHOICES.items()]
    fixed = rows.cube(*CHOICES).agg(*is_open, *figures).filter(~(F.col("all_roles") & F.col("all_countries") & F.col("all_months")))
    everything = rows.agg(*figures).select("*", *[F.lit(True).alias(flag) for flag in CHOICES.values()])
    columns = [name for pair in CHOICES.items() for name in reversed(pair)]
    both = fixed.unionByName(everything, allowMissingColumns=True)
    return both.select(*columns, "postings", "avg_salary_year", "avg_salary_hour")


def build_dashboard(jobs: DataFrame, root: str) -> DataFrame:
    """Store the figures, the top roles and the map's locations as tables under
    ``root``, each replaced as a whole; return the figures."""
    for name, table in {"figures": dashboard_figures, "top_roles": top_roles, "locations": by_location}.items():
        commit(table(jobs), f"{root}/{name}")
    return current(jobs.sparkSession, f"{root}/figures")


def run_jobs_dashboard_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    return build_dashboard(spark.read.parquet(table_path(sf_dir, "job_postings")), run_dir(spark, "jobs_dashboard"))


JOBS_DASHBOARD_BUILD_SQL = """
with p as (select distinct job_id, job_role, country, cast(date_trunc('month', posted_at) as date) as month, salary_year, salary_hour
           from job_postings)
select grouping(job_role) = 1 as all_roles, job_role, grouping(country) = 1 as all_countries, country,
       grouping(month) = 1 as all_months, month, count(*) as postings, avg(cast(salary_year as double)) as avg_salary_year,
       avg(cast(salary_hour as double)) as avg_salary_hour
from p group by cube (job_role, country, month)
"""
