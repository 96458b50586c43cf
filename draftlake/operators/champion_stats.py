"""Champion win, pick and ban rates, computed from detailed games.

Every report starts by counting per champion and group. Map-side partial aggregation prevents
skew from popular champions, and every later window runs over at most one row per champion.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    grouping_id,
    least,
    ln,
    posexplode,
    posexplode_outer,
    row_number,
    shiftright,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from draftlake.conventions import GAME_SIZE
from draftlake.functions.dates import month_start
from draftlake.functions.scores import wilson_lower_bound
from draftlake.operators.games import (
    all_champions,
    explode_picks,
    seat_won,
    explode_teams,
)
from draftlake.plans.ranking import top_per_group
from draftlake.plans.workspace import materialize
from draftlake.sources.feeds import PRO

COUNT_COLUMNS = (
    "picks",
    "wins",
    "games_picked",
    "games_banned",
    "games_present",
    "games_led",
)


def aggregate_champion_counts(games: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `COUNT_COLUMNS` per group and champion. All counts are additive across groups.

    Duplicate champions in a game are resolved within its row, so counting games needs no distinct
    aggregate. `games_led` attributes each game to its first pick, so it sums to the game count.
    """
    bans = [array_distinct("bans")] if "bans" in games.columns else []
    seat = col("seat")
    is_pick = seat < GAME_SIZE
    is_first_occurrence = array_position("mentions", col("champion_idx")) == seat + 1
    return (
        games.withColumn("mentions", concat(all_champions(), *bans))
        .select("*", posexplode_outer("mentions").alias("seat", "champion_idx"))
        .filter(col("champion_idx").isNotNull())
        .groupBy(*group_cols, "champion_idx")
        .agg(
            count_if(is_pick).alias("picks"),
            count_if(is_pick & seat_won("seat")).alias("wins"),
            count_if(is_pick & is_first_occurrence).alias("games_picked"),
            count_if(~is_pick).alias("games_banned"),
            count_if(is_first_occurrence).alias("games_present"),
            count_if(seat == 0).alias("games_led"),
        )
    )


def aggregate_pick_counts(games: DataFrame, *group_cols: str) -> DataFrame:
    """Run `aggregate_champion_counts` without bans, so each group has only its picked champions."""
    return aggregate_champion_counts(games.drop("bans"), *group_cols)


def group_game_count(*group_cols: str) -> Column:
    """Return a window expression over champion counts for the number of games in each group."""
    return F.sum("games_led").over(Window.partitionBy(*group_cols))


def pick_and_win_aggregates() -> list[Column]:
    """Return pick and win count aggregates for rows with a `won` column."""
    return [count("*").alias("picks"), count_if("won").alias("wins")]


def win_rate(trials_col: str = "picks") -> Column:
    """Return `wins` divided by `trials_col`, or null if there are no trials."""
    return try_divide("wins", trials_col).alias("win_rate")


def compute_overall_rates(games: DataFrame, champions: DataFrame) -> DataFrame:
    """Compute counts and rates for every champion in the vocabulary, including unpicked ones."""
    counts = materialize(aggregate_champion_counts(games))
    count_cols = ["picks", "wins", "games_picked", "games_banned"]
    return (
        champions.join(counts, "champion_idx", "left")
        .fillna(0, count_cols)
        .withColumn("games", counts.agg(F.sum("games_led")).scalar())
        .select("champion_idx", "champion", *count_cols, *_rate_columns())
    )


def compute_rates_cube(games: DataFrame) -> DataFrame:
    """Compute champion rates over a cube of source, tier and month.

    `open_filters` is a bitmask of the rolled-up dimensions: 4 for source, 2 for tier and 1 for
    month. The cube is built from counts at the finest grain rather than from individual picks.
    """
    dimensions = ("source", "tier", "played_month")
    return (
        aggregate_champion_counts(
            games.withColumn("played_month", month_start("played_day")), *dimensions
        )
        .groupingSets(_champion_grouping_sets(dimensions), *dimensions, "champion_idx")
        .agg(
            shiftright(grouping_id(), 1).cast("int").alias("open_filters"),
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        )
        .withColumn("games", group_game_count("open_filters", *dimensions))
        .select(
            "open_filters",
            *dimensions,
            "champion_idx",
            "games",
            "picks",
            "wins",
            *_rate_columns(),
        )
    )


def compute_position_rates(games: DataFrame) -> DataFrame:
    """Compute each champion's pick share and win rate by position, and flag its main position."""
    champion_window = Window.partitionBy("champion_idx")
    position_rank = row_number().over(
        champion_window.orderBy(desc("picks"), "position")
    )
    return (
        explode_picks(games)
        .filter(col("position").isNotNull())
        .groupBy("champion_idx", "position")
        .agg(*pick_and_win_aggregates())
        .select(
            "*",
            win_rate(),
            (col("picks") / F.sum("picks").over(champion_window)).alias(
                "position_share"
            ),
            (position_rank == 1).alias("is_main"),
        )
    )


def build_tier_list(games: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top champions per patch and position.

    Champions are ranked by the Wilson lower bound of their win rate to penalize small samples.
    """
    scored = (
        explode_picks(games)
        .dropna(subset=["patch", "position"])
        .groupBy("patch", "position", "champion_idx")
        .agg(*pick_and_win_aggregates())
        .filter(col("wins") > 0)
        .withColumn("score", wilson_lower_bound(col("wins"), col("picks")))
    )
    ranked = top_per_group(
        scored, ["patch", "position"], [desc("score"), "champion_idx"], top_k
    )
    return ranked.select(
        "patch", "position", "place", "champion_idx", "picks", "wins", "score"
    )


def compute_side_advantage(games: DataFrame) -> DataFrame:
    """Compute Blue's win rate and the majority-class baseline accuracy per source and league."""
    rate = col("blue_wins") / col("games")
    return (
        games.groupBy("source", "league")
        .agg(count("*").alias("games"), F.sum("result_binary").alias("blue_wins"))
        .select(
            "*",
            rate.alias("blue_win_rate"),
            sqrt(rate * (1 - rate) / col("games")).alias("std_error"),
            (100 * greatest(rate, 1 - rate)).alias("majority_accuracy"),
        )
    )


def compute_pick_diversity(games: DataFrame) -> DataFrame:
    """Compute pick diversity metrics per source and patch.

    Champion counts are derived from lineup counts, so a single pass produces both.
    """
    patch_window = Window.partitionBy("source", "patch")
    share = col("share")
    entropy = -F.sum(share * ln(share))
    champions_used = count("*")
    return (
        explode_teams(games, "source", "patch")
        .groupBy("source", "patch", sort_array("team").alias("lineup"))
        .count()
        .select("*", posexplode("lineup").alias("slot", "champion_idx"))
        .groupBy("source", "patch", "champion_idx")
        .agg(
            F.sum("count").alias("picks"),
            count_if(col("slot") == 0).alias("lineups_led"),
        )
        .withColumn("share", col("picks") / F.sum("picks").over(patch_window))
        .withColumn("place", row_number().over(patch_window.orderBy(desc("picks"))))
        .groupBy("source", "patch")
        .agg(
            expr(f"sum(picks) div {GAME_SIZE}").alias("games"),
            champions_used.alias("champions_used"),
            least(exp(entropy), champions_used).alias("effective_champions"),
            expr("sum(picks) FILTER (WHERE place <= 10) / sum(picks)").alias(
                "top_ten_share"
            ),
            F.sum("lineups_led").alias("lineups"),
        )
    )


def compare_pro_and_ladder(games: DataFrame, champions: DataFrame) -> DataFrame:
    """Compare each champion's picks, win rate and pick/ban presence in pro and ladder games."""
    scenes = ["pro", "ladder"]
    scene = when(col("source") == PRO, "pro").otherwise("ladder")
    counts = materialize(
        aggregate_champion_counts(games.withColumn("scene", scene), "scene")
        .groupBy("champion_idx")
        .pivot("scene", scenes)
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )

    def presence_rate(scene: str) -> Column:
        total_games = counts.agg(F.sum(f"{scene}_games_led")).scalar()
        return try_divide(f"{scene}_games_present", total_games)

    return (
        champions.join(counts, "champion_idx", "left")
        .fillna(0)
        .select(
            "champion_idx",
            *[col(f"{s}_picks").alias(f"{s}_count") for s in scenes],
            *[
                try_divide(f"{s}_wins", f"{s}_picks").alias(f"{s}_win_rate")
                for s in scenes
            ],
            *[presence_rate(s).alias(f"{s}_presence") for s in scenes],
        )
        .withColumn("presence_ratio", try_divide("pro_presence", "ladder_presence"))
    )


def _rate_columns() -> list[Column]:
    return [
        win_rate(),
        try_divide("games_picked", "games").alias("pick_rate"),
        try_divide("games_banned", "games").alias("ban_rate"),
    ]


def _champion_grouping_sets(dimensions: tuple[str, ...]) -> list[list[str]]:
    grouping_sets = [["champion_idx"]]
    for dimension in dimensions:
        grouping_sets += [[*group_cols, dimension] for group_cols in grouping_sets]
    return grouping_sets
