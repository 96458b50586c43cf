"""Data quality checks on raw picks. Partial aggregation combines repeated IDs before shuffling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from draftlake.conventions import GAME_KEY, GAME_SIZE
from draftlake.errors import DataQualityError
from draftlake.functions.teams import side_name
from draftlake.operators.picks import is_complete_pro_row

MAX_VIOLATIONS_SHOWN = 3


def require_empty(violations: DataFrame, description: str) -> None:
    """Raise `DataQualityError` with sample rows if `violations` is not empty."""
    if sample_rows := violations.take(MAX_VIOLATIONS_SHOWN):
        raise DataQualityError(
            f"found {description}, such as {[row.asDict() for row in sample_rows]}"
        )


def summarize_game_sizes(pro_raw: DataFrame) -> DataFrame:
    """Return a one-row summary checking for ten rows per tournament game, overall and per game.

    Totals alone can mislead, because missing rows in one game offset extra rows in another.
    """
    complete_row_gameid = when(is_complete_pro_row(), col("gameid")).alias("gameid")
    rows_per_game = when(col("gameid").isNotNull(), col("count"))
    total_complete_rows = zeroifnull(F.sum(rows_per_game))
    return (
        pro_raw.groupBy(complete_row_gameid)
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("rows_read"),
            total_complete_rows.alias("rows_kept"),
            count("gameid").alias("games"),
            (total_complete_rows == GAME_SIZE * count("gameid")).alias("totals_ok"),
            count_if(rows_per_game < GAME_SIZE).alias("short_games"),
            count_if(rows_per_game > GAME_SIZE).alias("long_games"),
        )
    )


def find_winner_conflicts(picks: DataFrame, strict: bool = False) -> DataFrame:
    """Return games with a conflicting or missing winner, and the winner each side reports."""

    def reported_winner(on_side: Column) -> Column:
        blue_won = when(on_side, col("won") == col("is_blue"))
        winner = coalesce(side_name(bool_and(blue_won)), lit("none"))
        return when(bool_and(blue_won) != bool_or(blue_won), "both").otherwise(winner)

    blue_reported = col("blue_says")
    red_reported = col("red_says")
    conflicts = (
        picks.groupBy(*GAME_KEY)
        .agg(
            reported_winner(col("is_blue")).alias("blue_says"),
            reported_winner(~col("is_blue")).alias("red_says"),
        )
        .filter((blue_reported != red_reported) | blue_reported.isin("both", "none"))
    )
    if strict:
        require_empty(conflicts, "games without an agreed winner")
    return conflicts
