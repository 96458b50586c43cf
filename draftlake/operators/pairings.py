"""Champion synergy and head-to-head statistics.

Combinations are generated within each game row, where the team size bounds their number, and are
partially aggregated in the same stage. Only the counts are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    stack,
    struct,
    try_divide,
    when,
)

from draftlake.conventions import TEAM_SIZE
from draftlake.functions.teams import as_set, lineup_key, subset, subset_indices
from draftlake.operators.champion_stats import pick_and_win_aggregates, win_rate
from draftlake.operators.games import (
    all_champions,
    position_name,
    seat_won,
    explode_teams,
)
from draftlake.operators.picks import union_sources
from draftlake.plans.ranking import top_per_group
from draftlake.plans.sizing import broadcast_if_small
from draftlake.plans.workspace import materialize


def head_to_head(games: DataFrame) -> DataFrame:
    """Compute meetings, wins and win rate for each champion against each opposing champion."""
    return _aggregate_head_to_head(_explode_opponent_pairs(games)).select(
        "*", win_rate("meetings")
    )


def find_best_counters(
    games: DataFrame, min_meetings: int = 20, top_n: int = 5
) -> DataFrame:
    """Return the same-position opponents with the best winning records against each champion."""
    counters = (
        _aggregate_lane_head_to_head(games)
        .filter((col("meetings") >= min_meetings) & (2 * col("wins") > col("meetings")))
        .select(
            "position",
            col("opponent_idx").alias("champion_idx"),
            col("champion_idx").alias("counter_idx"),
            "meetings",
            col("wins").alias("counter_wins"),
            win_rate("meetings"),
        )
    )
    order = [desc("win_rate"), desc("meetings"), "counter_idx"]
    return top_per_group(counters, ["position", "champion_idx"], order, top_n).select(
        "position",
        "champion_idx",
        "place",
        "counter_idx",
        "meetings",
        "counter_wins",
        "win_rate",
    )


def find_hardest_to_counter(
    games: DataFrame, min_meetings: int = 20, min_opponents: int = 3, top_n: int = 5
) -> DataFrame:
    """Return the champions with the highest worst-matchup win rate in each position.

    Only opponents faced at least `min_meetings` times count. A champion needs `min_opponents`
    such opponents, so that rarely picked champions don't rank highly for lack of data.
    """
    worst_matchup = F.min(struct(win_rate("meetings"), "opponent_idx"))
    eligible = (
        _aggregate_lane_head_to_head(games)
        .filter(col("meetings") >= min_meetings)
        .groupBy("position", "champion_idx")
        .agg(
            count("*").alias("opponents"),
            worst_matchup["opponent_idx"].alias("worst_opponent_idx"),
            worst_matchup["win_rate"].alias("worst_win_rate"),
        )
        .filter(col("opponents") >= min_opponents)
    )
    ranked = top_per_group(
        eligible, ["position"], [desc("worst_win_rate"), "champion_idx"], top_n
    )
    return ranked.select("position", "place", *eligible.columns[1:])


def find_most_helpful_bans(
    games: DataFrame, min_picks: int = 20, top_n: int = 3
) -> DataFrame:
    """Return the bans associated with the largest win rate gain for each champion.

    A null ban is appended to every game, so the null group holds each champion's totals.
    """
    bans = array_distinct(array_append("bans", lit(None).cast("bigint")))

    def count_without_ban(count_col: str) -> Column:
        total = F.max(when(col("ban_idx").isNull(), col(count_col)))
        return total.over(Window.partitionBy("champion_idx")) - col(count_col)

    gain = F.round(col("rate_with") - col("rate_without"), 9)
    helpful_bans = (
        games.withColumn("ban_idx", explode(bans))
        .select("*", posexplode(all_champions()).alias("seat", "champion_idx"))
        .withColumn("won", seat_won("seat"))
        .groupBy("champion_idx", "ban_idx")
        .agg(*pick_and_win_aggregates())
        .select(
            "champion_idx",
            "ban_idx",
            col("picks").alias("picks_with"),
            count_without_ban("picks").alias("picks_without"),
            win_rate().alias("rate_with"),
            try_divide(count_without_ban("wins"), count_without_ban("picks")).alias(
                "rate_without"
            ),
        )
        .filter(col("ban_idx") != col("champion_idx"))
        .filter((least("picks_with", "picks_without") >= min_picks) & (gain > 0))
    )
    ranked = top_per_group(
        helpful_bans, ["champion_idx"], [gain.desc(), "ban_idx"], top_n
    )
    return ranked.select("champion_idx", "place", *helpful_bans.columns[1:])


def compute_pair_lift(games: DataFrame) -> DataFrame:
    """Compute each teammate pair's win rate relative to the mean of their individual win rates.

    Individual champions are aggregated in the same pass as self-pairs.
    """

    def individual_win_rate(champion_col: str) -> Column:
        self_pair_rate = when(col("champion_a") == col("champion_b"), col("win_rate"))
        return F.max(self_pair_rate).over(Window.partitionBy(champion_col))

    return (
        explode_teams(games)
        .withColumn("team", as_set("team"))
        .withColumn("places", explode(subset_indices("team", [1, 2])))
        .groupBy(
            expr("team[array_min(places)] AS champion_a"),
            expr("team[array_max(places)] AS champion_b"),
        )
        .agg(count("*").alias("teams"), count_if("won").alias("wins"))
        .select("*", win_rate("teams"))
        .withColumn(
            "expected_rate",
            (individual_win_rate("champion_a") + individual_win_rate("champion_b")) / 2,
        )
        .filter(col("champion_a") < col("champion_b"))
        .withColumn("lift", try_divide("win_rate", "expected_rate"))
    )


def find_frequent_champion_sets(
    games: DataFrame, min_teams: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two to five champions on the same team.

    A set must appear in at least `min_teams` teams and at least `1 / support_divisor` of all teams.
    The search is level-wise, as in Apriori (Agrawal and Srikant, 1994): a candidate is counted only
    if its prefix and suffix, each one member shorter, are frequent. A team has at most ten subsets
    of each size, so a level has at most `10 * support_divisor` sets regardless of data volume.
    """
    lineups = materialize(
        explode_teams(games)
        .groupBy(as_set("team").alias("team"))
        .agg(count("*").alias("teams"), count_if("won").alias("wins"))
    )
    total_teams = lineups.agg(F.sum("teams")).first()[0] or 0
    is_frequent = (col("teams") >= min_teams) & (
        col("teams") * support_divisor >= total_teams
    )
    levels = []
    for size in range(2, TEAM_SIZE + 1):
        exploded = lineups.withColumn("places", explode(subset_indices("team", [size])))
        candidates = exploded.withColumn("core", subset("team", "places", size))
        if levels:
            previous_level = broadcast_if_small(
                levels[-1].select(col("core").alias("smaller"))
            )
            for start in (1, 2):
                subset_matches = F.slice("core", start, size - 1) == col("smaller")
                candidates = candidates.join(
                    previous_level, subset_matches, "left_semi"
                )
        candidate_counts = candidates.groupBy("core").agg(
            F.sum("teams").alias("teams"), F.sum("wins").alias("wins")
        )
        levels.append(materialize(candidate_counts.filter(is_frequent)))
    return union_sources(*levels).select(
        lineup_key("core").alias("core"),
        F.size("core").alias("core_size"),
        "teams",
        "wins",
        win_rate("teams"),
    )


def _explode_opponent_pairs(games: DataFrame) -> DataFrame:
    """Explode each game into up to 25 Blue/Red champion pairs, excluding mirror matchups."""
    return (
        games.select("*", posexplode("blue_champions").alias("blue_slot", "blue"))
        .select("*", posexplode("red_champions").alias("red_slot", "red"))
        .filter(col("blue") != col("red"))
    )


def _aggregate_lane_head_to_head(games: DataFrame) -> DataFrame:
    """Aggregate head-to-head records per position, for opponents who both play that position."""
    blue_position = get("position_codes", col("blue_slot"))
    red_position = get("position_codes", col("red_slot") + TEAM_SIZE)
    lane_pairs = (
        _explode_opponent_pairs(games)
        .filter(blue_position == red_position)
        .withColumn("position", blue_position)
    )
    return _aggregate_head_to_head(lane_pairs, "position").withColumn(
        "position", position_name(col("position"))
    )


def _aggregate_head_to_head(opponent_pairs: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate meetings and wins for Blue, then mirror the counts to cover both sides."""
    both_sides = stack(
        lit(2),
        "blue",
        "red",
        "blue_wins",
        "red",
        "blue",
        col("meetings") - col("blue_wins"),
    )
    return (
        opponent_pairs.groupBy(*group_cols, "blue", "red")
        .agg(count("*").alias("meetings"), F.sum("result_binary").alias("blue_wins"))
        .select(
            *group_cols,
            "meetings",
            both_sides.alias("champion_idx", "opponent_idx", "wins")
        )
        .groupBy(*group_cols, "champion_idx", "opponent_idx")
        .agg(F.sum("meetings").alias("meetings"), F.sum("wins").alias("wins"))
    )
