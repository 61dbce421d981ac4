"""Match results: the points table and its building blocks.

A match has two sides and a winner.  Both sides come from one scan (an
``explode`` of a two-element array) instead of scanning the table twice and
unioning, and the per-team counts are combined on the map side before the
shuffle, so a team in a fifth of all matches does not skew the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import eq_flag, month_start
from strata.workspace import table_path


def match_sides(matches: DataFrame) -> DataFrame:
    """One row per team appearance: (match_id, side, team_name, win_flag).

    ``win_flag`` is 1 when the side's team equals the winner exactly (case and
    spaces matter), else 0 -- also for a NULL team or winner.
    """
    sides = F.array(
        F.struct(F.lit(1).alias("side"), F.col("team_1").alias("team_name"), eq_flag("team_1", "winner").alias("win_flag")),
        F.struct(F.lit(2).alias("side"), F.col("team_2").alias("team_name"), eq_flag("team_2", "winner").alias("win_flag")),
    )
    return matches.select("match_id", F.explode(sides).alias("s")).select(
        "match_id", F.col("s.side").alias("side"), "s.team_name", "s.win_flag"
    )


def standings(matches: DataFrame) -> DataFrame:
    """Matches played, won and lost per team, most wins first.

    A draw, a NULL winner or a winner naming neither side is a loss for both
    sides; a NULL team is its own row.  Ties on wins go by team name, NULL
    last.
    """
    per_team = (
        match_sides(matches)
        .groupBy("team_name")
        .agg(
            F.count(F.lit(1)).alias("no_of_matches_played"),
            F.sum("win_flag").cast("bigint").alias("no_of_matches_won"),
        )
        .withColumn("no_of_losses", F.col("no_of_matches_played") - F.col("no_of_matches_won"))
    )
    return per_team.orderBy(F.desc("no_of_matches_won"), F.asc_nulls_last("team_name"))


def results_summary(matches: DataFrame) -> DataFrame:
    """Matches per month and outcome kind (team_1, team_2, no_result, other)."""
    outcome = (
        F.when(F.col("winner") == F.col("team_1"), "team_1")
        .when(F.col("winner") == F.col("team_2"), "team_2")
        .when(F.col("winner").isNull(), "no_result")
        .otherwise("other")
    )
    return (
        matches.select(month_start("match_date").alias("month"), outcome.alias("outcome"))
        .groupBy("month", "outcome")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


def read_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "matches"))


def run_standings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return standings(read_matches(spark, sf_dir))


def run_match_sides(spark: SparkSession, sf_dir: str) -> DataFrame:
    return match_sides(read_matches(spark, sf_dir))


def run_match_results_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return results_summary(read_matches(spark, sf_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each report returns; the test suite compares the Spark jobs with it.

MATCH_SIDES_SQL = """
with numbered as (select match_id, winner, unnest([1, 2]) as side, unnest([team_1, team_2]) as team_name from matches)
select match_id, side, team_name, cast(coalesce(team_name = winner, false) as integer) as win_flag from numbered
"""

STANDINGS_SQL = f"""
select team_name, count(match_id) as no_of_matches_played,
       count(*) filter (win_flag = 1) as no_of_matches_won, count(*) filter (win_flag = 0) as no_of_losses
from ({MATCH_SIDES_SQL}) group by all order by 3 desc, 1 nulls last
"""

MATCH_RESULTS_SUMMARY_SQL = """
select cast(date_trunc('month', match_date) as date) as month,
       case when winner = team_1 then 'team_1'
            when winner = team_2 then 'team_2'
            when winner is null then 'no_result'
            else 'other' end as outcome,
       count(*) as matches
from matches
group by 1, 2
"""
