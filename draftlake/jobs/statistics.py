"""Jobs that compute champion, pairing and trend statistics over all valid games.

Pass the `output_dir` of `publish_statistics` as `games_dir` to reuse its cleaned picks, or
that of `csv_to_statistics` to report on games imported from CSV files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from draftlake.conventions import GAME_LABELS
from draftlake.jobs.inputs import Inputs
from draftlake.operators import champion_stats as stats
from draftlake.operators import pairings, trends
from draftlake.operators.picks import union_sources, standardize_pro_picks
from draftlake.operators.players import compute_learning_curves
from draftlake.operators.scouting import find_signature_picks
from draftlake.operators.vocabulary import Vocabulary
from draftlake.plans.workspace import materialize
from draftlake.sources.store import Store


def champion_stats(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Compute win, pick and ban rates for every champion, including those never picked.

    The win rate is per pick. Pick and ban rates are fractions of all games, and a game counts once
    even if both sides chose the champion.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return stats.compute_overall_rates(
        inputs.games(with_bans=True), inputs.table("champions")
    )


def champion_position_stats(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Compute each champion's pick count and win rate by position.

    Returns one row per champion and position. `is_main` flags its most-picked position.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return stats.compute_position_rates(inputs.games())


def side_win_rates(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Compute the blue-side win rate, which is also the class balance, per source and league.

    `majority_accuracy` is the accuracy, in percent, of always predicting the majority class. It is
    the baseline a model has to beat.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return stats.compute_side_advantage(inputs.games())


def champion_stats_by_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    games_dir: str | None = None,
) -> DataFrame:
    """Precompute `champion_stats` as a cube over source, tier and month.

    Writes the `champion_stats` table. Rolled-up dimensions are null, and the `open_filters` bitmask
    distinguishes them from nulls in the data: 4 for source, 2 for tier and 1 for month.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    rates = stats.compute_rates_cube(inputs.games("tier", with_bans=True))
    return Store(spark, output_dir).write("champion_stats", rates)


def patch_tier_list(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Rank the top ten champions per patch and position, penalizing small samples.

    `score` is the lower bound of the 95% Wilson interval for the win rate. Champions with no wins
    are excluded.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return stats.build_tier_list(inputs.games("patch"))


def meta_diversity(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Measure pick diversity per source and patch.

    `effective_champions` is the number of equally popular champions that would give the same
    entropy. Also reports the pick share of the top ten champions and the distinct lineup count.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return stats.compute_pick_diversity(inputs.games("patch"))


def pro_vs_ladder_meta(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Compare each champion's presence and win rate between tournament and ladder games.

    Presence is the fraction of games in which the champion was picked or banned. A
    `presence_ratio` above 1 means higher presence in tournaments than on the ladder.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return stats.compare_pro_and_ladder(
        inputs.games(with_bans=True), inputs.table("champions")
    )


def weekly_champion_trends(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Compute each champion's week-over-week pick and win rates.

    Returns one row per champion and week in which it was picked. Weeks start on Monday. The prior
    rates come from the previous calendar week and are null if that week had no games.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return trends.compute_weekly_trends(inputs.games())


def rolling_champion_form(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Compute each champion's rolling 28-day pick share and win rate, per source and day.

    Returns a row for each day on which the champion was picked. The window is trailing, so games
    played on later days never change a row.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return trends.compute_rolling_stats(inputs.games())


def patch_movers(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Find the five largest increases and five largest decreases in champion pick rate per patch.

    Patches are sorted as version numbers, so 41.10 follows 41.9. Games whose patch is not in
    `major.minor` format are excluded.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return trends.find_top_pick_rate_changes(inputs.games("patch"))


def champion_matchups(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Compute each champion's head-to-head record against every opposing champion.

    Returns one row per observed ordered pair, regardless of position. Counter and ban
    recommendations are based on these records.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return pairings.head_to_head(inputs.games())


def counter_picks(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Find the five best counters to each champion in each position.

    A counter needs at least 20 matchups in that position and a win rate above 50% in them.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return pairings.find_best_counters(inputs.games())


def safe_first_picks(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Find the five champions per position that are hardest to counter, and so safe to pick first.

    Champions are ranked by their worst win rate against an opponent faced at least 20 times in that
    position, and need at least three such opponents to qualify.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return pairings.find_hardest_to_counter(inputs.games())


def effective_bans(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Find the three bans associated with the largest win rate increase for each champion.

    Compares the champion's picks in games with the ban, by either side, against its other picks.
    Each group needs at least 20 picks.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return pairings.find_most_helpful_bans(inputs.games(with_bans=True))


def champion_pair_synergy(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Compute the win rate lift for pairs of champions on the same team.

    Returns one row per pair. `lift` is the pair's win rate divided by the mean of the two
    champions' individual win rates, so 1 means no effect.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return pairings.compute_pair_lift(inputs.games())


def frequent_team_cores(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Find frequent itemsets of two to five champions on a team, with their win rates.

    The minimum support is five teams or 0.1% of all teams, whichever is greater. `core` holds the
    champion indexes joined by '-'.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return pairings.find_frequent_champion_sets(inputs.games())


def club_signature_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tournament club's top three signature champions, as candidates for target bans.

    `excess_picks` is the club's pick count minus the count expected from pick rates over all clubs.
    """
    inputs = Inputs(spark, data_dir)
    picks = standardize_pro_picks(inputs.table("pro_picks"))
    return find_signature_picks(Vocabulary(inputs.table("champions")).encode(picks))


def champion_mastery(
    spark: SparkSession, data_dir: str, games_dir: str | None = None
) -> DataFrame:
    """Compute ladder win rates by the player's prior experience with each champion.

    Returns one row per champion and `experience` bucket: at least 0, 1, 5, 20 or 100 picks on
    earlier days.
    """
    inputs = Inputs(spark, data_dir, games_dir=games_dir)
    return compute_learning_curves(inputs.ladder_games())


def publish_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the tables used by a pick and ban assistant in a single pass over the raw picks.

    Cleaning dominates the cost of every report, so it runs only once. The `games` table and the
    reports, each named after its standalone job, are then overwritten in one commit.
    Returns each report's row count.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    games = materialize(inputs.games(*GAME_LABELS, with_bans=True))
    reports = {
        "champion_stats_by_filter": stats.compute_rates_cube(games),
        "champion_position_stats": stats.compute_position_rates(games),
        "patch_tier_list": stats.build_tier_list(games),
        "weekly_champion_trends": trends.compute_weekly_trends(games),
        "champion_matchups": pairings.head_to_head(games),
        "counter_picks": pairings.find_best_counters(games),
        "effective_bans": pairings.find_most_helpful_bans(games),
        "champion_pair_synergy": pairings.compute_pair_lift(games),
    }
    store.commit(replace={"games": games, **reports})
    row_counts = [
        store.read(name).agg(lit(name).alias("report"), count("*").alias("row_count"))
        for name in reports
    ]
    return union_sources(*row_counts)
