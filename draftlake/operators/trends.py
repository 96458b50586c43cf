"""Champion pick rate and win rate trends by week, day and patch.

All trends are computed from per-champion aggregates, whose size depends on the number of
champions and time periods rather than the number of games.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    split,
    unix_date,
    when,
    zeroifnull,
)

from draftlake.functions.dates import week_start
from draftlake.operators.champion_stats import (
    group_game_count,
    aggregate_pick_counts,
    win_rate,
)
from draftlake.plans.ranking import top_per_group, with_row_number
from draftlake.plans.workspace import materialize

NUMERIC_PATCH_PATTERN = r"\A[0-9]{1,9}\.[0-9]{1,9}\z"
ROLLING_WINDOW_DAYS = 28


def compute_weekly_trends(games: DataFrame) -> DataFrame:
    """Compute each champion's weekly pick and win rates, along with the prior week's rates."""
    dated_games = games.withColumn("week_start", week_start("played_day")).dropna(
        subset="week_start"
    )
    pick_counts = materialize(aggregate_pick_counts(dated_games, "week_start"))
    weekly_totals = pick_counts.groupBy("week_start").agg(
        F.sum("games_led").alias("games")
    )
    next_week = date_add("week_start", 7).alias("week_start")
    prior_weekly_totals = weekly_totals.select(
        next_week, col("games").alias("prior_games")
    )
    prior_stats = pick_counts.select(
        next_week,
        "champion_idx",
        col("games_picked").alias("prior_games_picked"),
        win_rate().alias("prior_win_rate"),
    )
    return (
        pick_counts.join(weekly_totals, "week_start")
        .join(prior_weekly_totals, "week_start", "left")
        .join(prior_stats, ["week_start", "champion_idx"], "left")
        .select(
            "champion_idx",
            "week_start",
            "picks",
            (col("games_picked") / col("games")).alias("pick_rate"),
            win_rate(),
            (zeroifnull("prior_games_picked") / col("prior_games")).alias(
                "prior_pick_rate"
            ),
            "prior_win_rate",
        )
    )


def compute_rolling_stats(games: DataFrame) -> DataFrame:
    """Compute rolling 28-day stats per source and champion for each day the champion was picked."""
    daily_counts = materialize(
        aggregate_pick_counts(games.dropna(subset="played_day"), "source", "played_day")
    )
    rolling_window = Window.orderBy(unix_date("played_day")).rangeBetween(
        1 - ROLLING_WINDOW_DAYS, 0
    )
    champion_window = rolling_window.partitionBy("source", "champion_idx")
    source_totals = (
        daily_counts.groupBy("source", "played_day")
        .agg(F.sum("picks").alias("all_picks"))
        .withColumn(
            "all_picks", F.sum("all_picks").over(rolling_window.partitionBy("source"))
        )
    )
    picks = col("picks_28d")
    wins = col("wins_28d")
    return (
        daily_counts.withColumn("picks_28d", F.sum("picks").over(champion_window))
        .withColumn("wins_28d", F.sum("wins").over(champion_window))
        .join(source_totals, ["source", "played_day"])
        .select(
            "source",
            "champion_idx",
            "played_day",
            picks,
            wins,
            (wins / picks).alias("win_rate_28d"),
            (picks / col("all_picks")).alias("pick_share_28d"),
        )
    )


def find_top_pick_rate_changes(games: DataFrame, top_n: int = 5) -> DataFrame:
    """Find the top champion pick rate gains and drops between consecutive numeric patches."""
    pick_rate = col("games_picked") / group_game_count("patch")
    rates = materialize(
        aggregate_pick_counts(
            games.filter(col("patch").rlike(NUMERIC_PATCH_PATTERN)), "patch"
        ).select("patch", "champion_idx", pick_rate.alias("pick_rate"))
    )
    patch_pairs = _pair_consecutive_patches(rates.select("patch").distinct())
    current_rates = rates.join(patch_pairs, "patch")
    prior_rates = rates.toDF("prior_patch", "champion_idx", "prior_pick_rate").join(
        patch_pairs, "prior_patch"
    )
    delta = F.round(col("pick_rate") - col("prior_pick_rate"), 9)
    rate_changes = (
        current_rates.join(
            prior_rates, ["patch", "prior_patch", "champion_idx"], "full"
        )
        .fillna(0.0, ["pick_rate", "prior_pick_rate"])
        .filter(delta != 0)
        .withColumn("direction", when(delta > 0, "up").otherwise("down"))
    )
    sort_order = [F.abs(delta).desc(), "champion_idx"]
    return top_per_group(
        rate_changes, ["patch", "direction"], sort_order, top_n
    ).select(
        "patch",
        "direction",
        "place",
        "prior_patch",
        "champion_idx",
        "pick_rate",
        "prior_pick_rate",
    )


def _pair_consecutive_patches(patches: DataFrame) -> DataFrame:
    """Pair each patch after the first with its `prior_patch`, in version order (41.9 < 41.10)."""
    versions = patches.withColumn("version", split("patch", r"\.").cast("array<int>"))
    numbered = with_row_number(versions, "number", order=["version", "patch"])
    prior_patches = numbered.select(
        col("patch").alias("prior_patch"), expr("number + 1 AS number")
    )
    return numbered.join(prior_patches, "number").select("patch", "prior_patch")
