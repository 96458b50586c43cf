"""Approximate aggregation jobs that use fixed-size sketches with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from draftlake.jobs.inputs import Inputs
from draftlake.operators import sketches
from draftlake.sources.store import Store


def approx_matchup_uniqueness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct matchup and lineup counts to within 1%, per source and overall ('all').

    Writes `matchup_sketches`, one row per source, and derives every estimate from that table.
    """
    source_sketches = sketches.matchup_sketches(Inputs(spark, data_dir).games())
    return sketches.estimate_distinct_matchups(
        Store(spark, output_dir).write("matchup_sketches", source_sketches)
    )


def approx_champion_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each champion's distinct player count to within 5%, per month and overall.

    Uses raw ladder rows, including invalid games. In the period 'all', each player counts once.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_players_per_champion(
        inputs.table("ladder_picks"), inputs.vocabulary
    )


def approx_popular_trios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trios that appear in at least 0.4% of teams, without keeping a count for every trio.

    The count error is at most 0.1% of all teams, so slightly rarer trios may also be returned.
    """
    return sketches.find_frequent_trios(Inputs(spark, data_dir).games())


def approx_logit_quantiles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate percentiles of the synergy logit to measure draft imbalance in each league.

    Returns one row per league and percentile from 1 to 99. Each value is an observed logit.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    model = inputs.synergy_model
    return sketches.estimate_logit_percentiles(
        inputs.examples_for(model).withColumn("logit", model.logit())
    )
