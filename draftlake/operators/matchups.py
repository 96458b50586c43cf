"""Count distinct matchups and detect rematches and duplicate games."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    zeroifnull,
)

from draftlake.conventions import TEAM_COLUMNS
from draftlake.functions.teams import lineup_key, matchup_id, team_key

ALL_SOURCES = "all"


def with_matchup_keys(games: DataFrame) -> DataFrame:
    """Add the pooled `matchup_id` and the team-preserving `team_key`."""
    keys = {
        "matchup_id": matchup_id(*TEAM_COLUMNS),
        "team_key": team_key(*TEAM_COLUMNS),
    }
    return games.withColumns(keys)


def count_distinct_matchups(games: DataFrame) -> DataFrame:
    """Count games, distinct champion pools and distinct team pairings, per source and overall.

    Pre-aggregation leaves at most 126 pairings per pool and source, so a pool's rows fit in one
    partition. Both distinct counts, at both levels, then need no further shuffle.
    """
    pool_counts = (
        with_matchup_keys(games)
        .groupBy("matchup_id", "team_key", "source")
        .agg(count("*").alias("games"))
        .repartition("matchup_id")
        .withColumn("source", explode(array("source", lit(ALL_SOURCES))))
        .groupBy("matchup_id", "source")
        .agg(
            F.sum("games").alias("games"), count_distinct("team_key").alias("pairings")
        )
    )
    overall_placeholder = games.sparkSession.range(0, 1, 1, 1).select(
        lit(ALL_SOURCES).alias("source")
    )
    return (
        pool_counts.unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            zeroifnull(F.sum("games")).alias("games"),
            count("matchup_id").alias("matchups"),
            zeroifnull(F.sum("pairings")).alias("team_matchups"),
        )
    )


def find_rematches(games: DataFrame) -> DataFrame:
    """Return lineup pairings played more than once, with their game and win counts."""
    blue_won = col("result_binary") == 1
    blue_is_first = lineup_key("blue_champions") <= lineup_key("red_champions")
    return (
        with_matchup_keys(games)
        .groupBy("team_key", "matchup_id")
        .agg(
            count("*").alias("games"),
            count_if(blue_won).alias("blue_wins"),
            count_if(blue_won == blue_is_first).alias("first_team_wins"),
        )
        .filter(col("games") > 1)
    )


def find_cross_source_duplicates(games: DataFrame) -> DataFrame:
    """Return game IDs found in multiple sources, flagging whether teams and winners match.

    Each source has one row per ID, so group size is bounded by the number of sources.
    """

    def all_equal(value: Column) -> Column:
        return F.min(value) == F.max(value)

    lineups = concat(*[sort_array(team) for team in TEAM_COLUMNS])
    return (
        games.groupBy("gameid")
        .agg(
            sort_array(collect_set("source")).alias("sources"),
            all_equal(lineups).alias("same_teams"),
            all_equal(col("result_binary")).alias("same_winner"),
        )
        .filter(size("sources") > 1)
    )
