"""Build games from delivered files, where later files may correct earlier ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    avg,
    col,
    count_if,
    expr,
    posexplode_outer,
)

from draftlake.conventions import GAME_KEY, GAME_LABELS
from draftlake.operators.champion_stats import pick_and_win_aggregates, win_rate
from draftlake.operators.cleaning import CleanedGames
from draftlake.operators.games import (
    all_champions,
    build_detailed_games,
    find_invalid_games,
    position_name,
    seat_won,
)
from draftlake.operators.picks import (
    union_sources,
    standardize_ladder_picks,
    standardize_pro_picks,
)
from draftlake.operators.vocabulary import Vocabulary
from draftlake.sources.deliveries import DELIVERY_ORDER_COLUMNS, ImportedFiles
from draftlake.sources.feeds import DETAIL_FIELDS
from draftlake.sources.versions import Versioning


def delivered_picks(imported: ImportedFiles) -> DataFrame:
    """Standardize and union the picks from the pro and ladder feeds."""
    return union_sources(
        standardize_pro_picks(imported.pro_picks),
        standardize_ladder_picks(imported.ladder_picks),
    )


def get_latest_delivered_games(
    records: DataFrame, vocabulary: Vocabulary
) -> CleanedGames:
    """Build games per file and deduplicate them, keeping each game's latest valid delivery.

    The returned matches are detailed games with a `file_id` and a per-seat `kills` array.
    """
    imported = ImportedFiles.parse(records, DETAIL_FIELDS)
    picks = vocabulary.encode(delivered_picks(imported))
    with_bans = vocabulary.encode(picks, "ban", into="ban_idx")
    games = build_detailed_games(
        with_bans, GAME_LABELS, within=DELIVERY_ORDER_COLUMNS, per_seat=["kills"]
    )
    return CleanedGames(
        Versioning(GAME_KEY, DELIVERY_ORDER_COLUMNS).newest(games),
        find_invalid_games(picks, ["file_id"]),
        vocabulary.champions,
        imported.quarantine(),
    )


def compute_patch_position_rates(games: DataFrame) -> DataFrame:
    """Compute each champion's win rate, pick rate and mean kills by source, patch and position.

    Null grouping keys form their own groups. A game counts once towards `pick_rate`, even if both
    sides picked the champion in the same position.
    """
    seats = arrays_zip(
        all_champions().alias("champion_idx"), col("position_codes").alias("code")
    )
    is_first_occurrence = array_position("seats", col("pick")) == col("seat") + 1
    games_in_patch = F.sum("games_led").over(Window.partitionBy("source", "patch"))
    return (
        games.withColumn("seats", seats)
        .select("*", posexplode_outer("seats").alias("seat", "pick"))
        .withColumns(
            {"position": position_name(col("pick.code")), "won": seat_won("seat")}
        )
        .groupBy("source", "patch", "position", "pick.champion_idx")
        .agg(
            *pick_and_win_aggregates(),
            count_if(is_first_occurrence).alias("games_picked"),
            count_if(col("seat") == 0).alias("games_led"),
            avg(expr("kills[seat]")).alias("mean_kills"),
        )
        .select(
            *("source", "patch", "position", "champion_idx", "picks", "wins"),
            win_rate(),
            (col("games_picked") / games_in_patch).alias("pick_rate"),
            "mean_kills",
        )
    )
