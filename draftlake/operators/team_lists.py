"""Build tournament team lists from raw, unvalidated picks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from draftlake.conventions import GAME_SIZE, TEAM_SIZE
from draftlake.functions.teams import side_name
from draftlake.operators.games import find_invalid_games, build_valid_games
from draftlake.operators.picks import is_complete_pro_row, standardize_pro_picks
from draftlake.operators.vocabulary import Vocabulary
from draftlake.plans.joins import lookup_join
from draftlake.plans.ranking import top_per_group
from draftlake.plans.workspace import materialize

TEAM_KEY = ("gameid", "league", "side", "result")


def build_team_list_parts(
    raw_picks: DataFrame, champions: DataFrame, part_lines: int = 65_536
) -> DataFrame:
    """Collect each team's champions in file order, one row per chunk of `part_lines` lines.

    Line numbers are unique, so a part has at most `part_lines` elements even when the data is
    heavily skewed toward a placeholder ID. Unknown champion names produce null elements.
    """
    sorted_picks = sort_array(collect_list(struct("line_no", "champion_idx")))
    return (
        Vocabulary(champions)
        .encode(raw_picks.filter(is_complete_pro_row()))
        .groupBy(
            *TEAM_KEY, (col("line_no") - pmod("line_no", part_lines)).alias("part")
        )
        .agg(sorted_picks["champion_idx"].alias("champions"))
    )


def merge_team_list_parts(parts: DataFrame) -> DataFrame:
    """Concatenate each team's parts in order, returning one row per team.

    Each part is already a sorted array, so this step only concatenates. Each result must fit in
    a single row; if a team might be too large, inspect the `build_team_list_parts` output instead.
    """
    sorted_parts = sort_array(collect_list(struct("part", "champions")))
    return parts.groupBy(*TEAM_KEY).agg(
        flatten(sorted_parts["champions"]).alias("champions"),
        F.sum(size("champions")).alias("picks"),
    )


def build_paired_games(raw_picks: DataFrame, champions: DataFrame) -> DataFrame:
    """Return valid games plus pairs of complete teams from rejected games, flagged `recovered`.

    Rows of rejected games are deduplicated. If enough remain for two games, the game is flagged
    `shared_id`, and its paired teams may come from different games.
    """
    picks = Vocabulary(champions).encode(standardize_pro_picks(raw_picks))
    rejected_ids = materialize(find_invalid_games(picks).select("gameid"))
    deduped_picks = materialize(
        lookup_join(picks, rejected_ids, ["gameid"], spread_by="line_no")
        .groupBy(
            "gameid", "league", "is_blue", "won", "position", "champion", "champion_idx"
        )
        .agg(F.min("line_no").alias("line_no"))
    )
    shared_id_flags = deduped_picks.groupBy("gameid").agg(
        (count("*") >= 2 * GAME_SIZE).alias("shared_id")
    )
    recovered = pair_sides(full_teams(deduped_picks)).withColumn("recovered", lit(True))
    default_flags = {"recovered": lit(False), "shared_id": lit(False)}
    valid = build_valid_games(picks).drop("source").withColumns(default_flags)
    return valid.unionByName(recovered.join(shared_id_flags, "gameid"))


def full_teams(picks: DataFrame) -> DataFrame:
    """Return teams with exactly five picks, all of them known champions.

    Only the first six rows per team are aggregated, which is enough to detect oversized teams.
    """
    team_key = ["gameid", "league", "is_blue", "won"]
    ranked_picks = top_per_group(
        picks.dropna(subset="is_blue"), team_key, ["line_no"], TEAM_SIZE + 1, "slot"
    )
    sorted_picks = sort_array(collect_list(struct("slot", "champion_idx")))
    is_full = (count("*") == TEAM_SIZE) & (count("champion_idx") == TEAM_SIZE)
    return (
        ranked_picks.groupBy(*team_key)
        .agg(sorted_picks["champion_idx"].alias("champions"), is_full.alias("is_full"))
        .filter("is_full")
        .drop("is_full")
    )


def pair_sides(teams: DataFrame) -> DataFrame:
    """Pair Blue and Red teams that have the same game ID, league and winner.

    This is more lenient than validation: rows outside the two teams don't invalidate the game.
    """
    is_blue = col("is_blue")
    return (
        teams.groupBy(
            "gameid", "league", side_name(col("won") == is_blue).alias("result")
        )
        .agg(
            F.max(when(is_blue, col("champions"))).alias("blue_champions"),
            F.max(when(~is_blue, col("champions"))).alias("red_champions"),
        )
        .dropna()
        .withColumn("result_binary", (col("result") == "Blue").cast("int"))
    )
