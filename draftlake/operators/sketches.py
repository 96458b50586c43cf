"""Approximate aggregations using fixed-size sketches, for when exact counts are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    explode,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    split,
    when,
    zeroifnull,
)

from draftlake.conventions import TEAM_COLUMNS
from draftlake.functions.dates import month_start, utc_day
from draftlake.functions.teams import (
    as_set,
    lineup_key,
    matchup_id,
    subset,
    subset_indices,
)
from draftlake.operators.games import explode_teams
from draftlake.operators.matchups import ALL_SOURCES
from draftlake.operators.vocabulary import Vocabulary

# HyperLogLog precision (log2 of the bucket count); the standard errors are about 0.15% and 0.8%.
MATCHUP_SKETCH_BITS = 19
PLAYER_SKETCH_BITS = 14

TRIOS_PER_TEAM = 10
# A frequent-items sketch tracking n items has a maximum error of this factor * input size / n.
FREQUENT_ITEMS_ERROR = 2.625
SUMMARIES_PER_MERGE = 256


def matchup_sketches(games: DataFrame) -> DataFrame:
    """Return the game count and HLL sketches of matchups and lineups for each source."""
    blue, red = [
        hll_sketch_agg(lineup_key(team), MATCHUP_SKETCH_BITS) for team in TEAM_COLUMNS
    ]
    matchup_sketch = hll_sketch_agg(matchup_id(*TEAM_COLUMNS), MATCHUP_SKETCH_BITS)
    return games.groupBy("source").agg(
        count("*").alias("games"),
        matchup_sketch.alias("matchups"),
        hll_union(blue, red).alias("lineups"),
    )


def estimate_distinct_matchups(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per source and overall from the output of `matchup_sketches`."""
    overall = sketches.agg(
        lit(ALL_SOURCES).alias("source"),
        zeroifnull(F.sum("games")).alias("games"),
        hll_union_agg("matchups").alias("matchups"),
        hll_union_agg("lineups").alias("lineups"),
    )
    estimates = {name: hll_sketch_estimate(name) for name in ("matchups", "lineups")}
    return sketches.unionByName(overall).withColumns(estimates)


def estimate_players_per_champion(
    ladder_raw: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count picks and estimate distinct players per champion, by UTC month and overall ('all')."""
    picks = ladder_raw.dropna(subset=["player_id", "played_at"])
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        vocabulary.encode(picks.withColumn("source", lit("ladder")))
        .dropna(subset="champion_idx")
        .groupBy("champion_idx", month_start(utc_day("played_at")).alias("month"))
        .agg(
            count("*").alias("picks"),
            hll_sketch_agg("player_id", PLAYER_SKETCH_BITS).alias("players"),
        )
        .withColumn("period", explode(periods))
        .groupBy("champion_idx", "period")
        .agg(
            F.sum("picks").alias("picks"),
            hll_sketch_estimate(hll_union_agg("players")).alias("players"),
        )
    )


def find_frequent_trios(games: DataFrame, min_support: float = 0.004) -> DataFrame:
    """Find all champion trios that appear in at least a `min_support` fraction of teams.

    The result may include less frequent trios, but none below half of `min_support`. Each task
    builds one frequent-items sketch (Misra and Gries, 1982), sized so that the count error is at
    most a quarter of the threshold. Sketches are merged in two stages.
    """
    error_tolerance = min_support / 4
    max_items = math.ceil(FREQUENT_ITEMS_ERROR * TRIOS_PER_TEAM / error_tolerance)
    trio = split("item", "-").cast("array<bigint>")
    return (
        explode_teams(games)
        .withColumn("team", as_set("team"))
        .select(
            "team",
            posexplode_outer(subset_indices("team", [3])).alias("number", "places"),
        )
        .withColumn(
            "trio", when(col("number") >= 0, lineup_key(subset("team", "places", 3)))
        )
        .withColumn("merger", floor(spark_partition_id() / SUMMARIES_PER_MERGE))
        .groupBy("merger")
        .agg(
            count_if(zeroifnull("number") == 0).alias("teams"),
            expr(f"approx_top_k_accumulate(trio, {max_items})").alias("summary"),
        )
        # Group by a constant: a global aggregation would emit empty sketches for empty
        # partitions, which Spark fails to merge.
        .groupBy(lit(ALL_SOURCES))
        .agg(
            F.sum("teams").alias("total_teams"),
            expr(f"approx_top_k_combine(summary, {max_items})").alias("summary"),
        )
        .select(
            "total_teams", inline(expr(f"approx_top_k_estimate(summary, {max_items})"))
        )
        .filter(col("item").isNotNull())
        .filter(col("count") >= (min_support - error_tolerance) * col("total_teams"))
        .select(
            *[trio[i].alias(f"champion_{letter}") for i, letter in enumerate("abc")],
            col("count").alias("teams"),
            "total_teams",
        )
    )


def estimate_logit_percentiles(
    predictions: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate logit percentiles per league, with relative rank error at most 1 / `accuracy`."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        predictions.groupBy("league")
        .agg(
            count("*").alias("examples"),
            percentile_approx("logit", quantiles, accuracy).alias("logits"),
        )
        .select("league", "examples", posexplode("logits").alias("place", "logit"))
        .withColumn("pct", get(lit(list(percentiles)), col("place")))
        .select("league", "pct", "examples", "logit")
    )
