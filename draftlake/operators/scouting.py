"""Identify champions to ban against a tournament team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, posexplode

from draftlake.operators.champion_stats import pick_and_win_aggregates, win_rate
from draftlake.operators.games import all_champions, seat_won, build_valid_games
from draftlake.plans.joins import lookup_join
from draftlake.plans.ranking import top_per_group
from draftlake.plans.workspace import materialize


def find_signature_picks(picks: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each team's top champions by picks above the overall baseline, using valid games.

    `excess_picks` is the team's pick count minus the count expected from the overall pick share.
    Unlike a ratio, it doesn't favour a rare champion that was picked once.
    """
    team_stats = materialize(
        build_valid_games(picks, per_seat=["teamname"])
        .select("*", posexplode(all_champions()).alias("seat", "champion_idx"))
        .withColumns({"teamname": expr("teamname[seat]"), "won": seat_won("seat")})
        .filter(col("teamname") != "")
        .groupBy("teamname", "champion_idx")
        .agg(*pick_and_win_aggregates())
    )
    overall_pick_share = col("picks") / team_stats.agg(F.sum("picks")).scalar()
    baseline = materialize(
        team_stats.groupBy("champion_idx")
        .agg(F.sum("picks").alias("picks"))
        .select("champion_idx", overall_pick_share.alias("field_share"))
    )
    expected_picks = col("field_share") * F.sum("picks").over(
        Window.partitionBy("teamname")
    )
    above_baseline = (
        lookup_join(team_stats, baseline, ["champion_idx"], spread_by="teamname")
        .withColumn("excess_picks", F.round(col("picks") - expected_picks, 6))
        .filter(col("excess_picks") > 0)
    )
    ranked = top_per_group(
        above_baseline, ["teamname"], [desc("excess_picks"), "champion_idx"], top_n
    )
    return ranked.select(
        "teamname", "place", "champion_idx", "picks", "excess_picks", win_rate()
    )
