"""Aggregate encoded picks into one row per game, and explode games into teams and picks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat,
    count_if,
    first,
    get,
    lit,
    min_by,
    posexplode,
    row_number,
)

from draftlake.conventions import GAME_KEY, GAME_LABELS, GAME_SIZE, POSITIONS, TEAM_SIZE
from draftlake.functions.dates import utc_day
from draftlake.functions.teams import side_name
from draftlake.session import get_shuffle_partitions

GAME_COUNT_EXPRS = {
    "game_rows": "count(*)",
    "blue_rows": "count_if(is_blue)",
    "red_rows": "count_if(NOT is_blue)",
    "unknown_picks": "count_if(champion_idx IS NULL)",
    "rows_naming_blue": "count_if(won = is_blue)",
    "rows_naming_red": "count_if(won != is_blue)",
}
PICKS_PER_TASK = 750_000


def game_count_aggregates() -> list[Column]:
    """Return the count aggregates that `game_rejection_reason` uses to validate a game."""
    return [F.expr(f"{expr} AS {name}") for name, expr in GAME_COUNT_EXPRS.items()]


def game_rejection_reason() -> Column:
    """Return the first validation rule a game fails, or null if it is valid.

    Requires the `game_count_aggregates` columns and `mixed_leagues`.
    """
    return F.expr(f"""CASE
            WHEN game_rows != {GAME_SIZE} THEN 'row_count'
            WHEN least(blue_rows, red_rows) != {TEAM_SIZE} THEN 'sides'
            WHEN mixed_leagues THEN 'league'
            WHEN unknown_picks > 0 THEN 'champion'
            WHEN greatest(rows_naming_blue, rows_naming_red) != {GAME_SIZE} THEN 'winner'
        END""")


def match_columns() -> list[Column]:
    """Derive a valid game's `MATCH_COLUMNS` from its counts, `league` and per-seat `champions`."""
    return [
        col("league"),
        F.expr("if(rows_naming_blue > 0, 'Blue', 'Red') AS result"),
        F.expr(f"slice(champions, 1, {TEAM_SIZE}) AS blue_champions"),
        F.expr(f"slice(champions, {TEAM_SIZE + 1}, {TEAM_SIZE}) AS red_champions"),
        F.expr("int(rows_naming_blue > 0) AS result_binary"),
    ]


def build_valid_games(
    picks: DataFrame, within: Sequence[str] = (), per_seat: Sequence[str] = ()
) -> DataFrame:
    """Build one labelled row per valid game, with each team's picks in file order.

    The `within` columns, such as a file or fetch id, are added to the grouping key. The
    `per_seat` columns are collected into arrays of ten values, Blue's first.
    """
    details = {name: _array_by_seat(name) for name in per_seat}
    return _aggregate_games(picks, [*within, *GAME_KEY], labels=(), details=details)


def build_detailed_games(
    picks: DataFrame,
    labels: Sequence[str] = (),
    within: Sequence[str] = (),
    per_seat: Sequence[str] = (),
) -> DataFrame:
    """Build the same rows as `build_valid_games`, plus the detail columns used for statistics.

    `position_codes`, `player_ids` and, if bans were encoded, `bans` are per-seat arrays. Each is
    a separate aggregate, so column pruning removes unused ones all the way down to the scan.
    `played_day` and the string columns in `labels` come from the game's first row.
    """
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {code}" for code, name in enumerate(POSITIONS)
    )
    details = {
        "position_codes": _array_by_seat("position"),
        "player_ids": _array_by_seat("player_id"),
        "played_day": utc_day(min_by("played_at", "row_no")),
        **{name: _array_by_seat(name) for name in per_seat},
    }
    if "ban_idx" in picks.columns:
        details["bans"] = _array_by_seat("ban_idx")
    encoded_picks = picks.withColumn(
        "position", F.expr(f"CASE position {when_clauses} END")
    )
    return _aggregate_games(encoded_picks, [*within, *GAME_KEY], labels, details)


def find_invalid_games(picks: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the games rejected by `build_valid_games`, with full row counts and the reason.

    Rows are pre-aggregated by league, because comparing leagues in the aggregate would force a
    sort of the picks.
    """
    key_cols = [*within, *GAME_KEY]
    count_cols = ["game_rows", "blue_rows", "red_rows", "unknown_picks"]
    totals = [F.sum(name).alias(name) for name in GAME_COUNT_EXPRS]
    return (
        picks.groupBy(*key_cols, "league")
        .agg(*game_count_aggregates())
        .groupBy(*key_cols)
        .agg(*totals, F.expr("count(*) > 1 AS mixed_leagues"))
        .select(*key_cols, *count_cols, game_rejection_reason().alias("reason"))
        .filter("reason IS NOT NULL")
    )


def explode_teams(games: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each game or example into one row per `side`, with `team`, `opponents` and `won`."""
    return games.selectExpr(
        *extra_cols,
        """inline(array(
            ('Blue' AS side, blue_champions AS team, red_champions AS opponents,
             result_binary = 1 AS won),
            ('Red' AS side, red_champions AS team, blue_champions AS opponents,
             result_binary = 0 AS won)
        ))""",
    )


def all_champions() -> Column:
    """Return a game's ten champions in seat order: Blue's five, then Red's."""
    return concat("blue_champions", "red_champions")


def seat_won(seat_col: str) -> Column:
    """Check whether the 0-based seat in `seat_col` is on the winning side."""
    return F.expr(f"({seat_col} < {TEAM_SIZE}) = (result_binary = 1)")


def position_name(code: Column) -> Column:
    """Decode an element of `position_codes` to its position name."""
    return get(lit(list(POSITIONS)), code)


def explode_picks(games: DataFrame) -> DataFrame:
    """Explode each detailed game into ten rows, one per pick."""
    seat = col("seat")
    ban_cols = [F.expr("bans[seat] AS ban_idx")] if "bans" in games.columns else []
    return games.select(
        "*", posexplode(all_champions()).alias("seat", "champion_idx")
    ).select(
        *GAME_KEY,
        side_name(seat < TEAM_SIZE).alias("side"),
        (seat % TEAM_SIZE + 1).alias("slot"),
        "champion_idx",
        seat_won("seat").alias("won"),
        position_name(F.expr("position_codes[seat]")).alias("position"),
        *ban_cols,
        F.expr("player_ids[seat] AS player_id"),
        "played_day",
        *[label for label in GAME_LABELS if label in games.columns],
    )


def _array_by_seat(column: str) -> Column:
    seat_exprs = [
        f"max(if(seat = {seat}, {column}, NULL))" for seat in range(1, GAME_SIZE + 1)
    ]
    return F.expr(f"array({', '.join(seat_exprs)})")


def _repartition_by_game(picks: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add `_game_hash` and repartition large inputs by it, targeting `PICKS_PER_TASK` rows a task.

    Spark sizes partitions by compressed bytes, but picks take ten times that space in a sort.
    An explicit partition count prevents filtering before the shuffle, so the few heavily skewed
    keys are dropped first. They have too many rows to be valid games.
    """
    spark = picks.sparkSession
    hashed_picks = picks.withColumn("_game_hash", F.hash(*key_cols))
    num_partitions = math.ceil(picks.count() / PICKS_PER_TASK)
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return hashed_picks
    key_counts = picks.groupBy(*key_cols).count()
    skewed_keys = key_counts.filter(col("count") > max(PICKS_PER_TASK // 10, GAME_SIZE))
    skewed_keys = skewed_keys.select(
        *[col(name).alias(f"_{name}") for name in key_cols]
    )
    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in key_cols]
    filtered_picks = hashed_picks.join(
        broadcast(skewed_keys), join_condition, "left_anti"
    )
    return filtered_picks.repartition(num_partitions, "_game_hash")


def _aggregate_games(
    picks: DataFrame,
    key_cols: Sequence[str],
    labels: Sequence[str],
    details: dict[str, Column],
) -> DataFrame:
    """Assign picks to seats, Blue's first, and return valid games with the `details` aggregates.

    An eleventh row is enough to invalidate a game, so later rows can be dropped. Spark also applies
    the `row_no` filter before the shuffle, so a key with millions of rows causes no skew. The picks
    are shuffled once, and each game's aggregation buffer has a fixed size. The hash is the leading
    sort key, which lets sorts distinguish games without comparing their ids.
    """
    partition_cols = ["_game_hash", *key_cols]
    string_cols = ["league", *labels]
    # Spark only pushes down the `row_no` filter if every window frame ends at the current row.
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_cols = {
        "row_no": row_number().over(window),
        "blue_no": count_if("is_blue").over(window),
        "other_league": col("league") != first("league").over(window),
        **{name: first(name).over(window) for name in string_cols},
    }
    aggregates = {
        "mixed_leagues": bool_or("other_league"),
        "champions": _array_by_seat("champion_idx"),
        **details,
    }
    return (
        _repartition_by_game(picks, key_cols)
        .withColumns(window_cols)
        .filter(f"row_no <= {GAME_SIZE + 1}")
        .withColumn(
            "seat", F.expr(f"if(is_blue, blue_no, {TEAM_SIZE} + row_no - blue_no)")
        )
        # Strings are cheap as grouping keys, but aggregating them would prevent hash aggregation.
        .groupBy(*partition_cols, *string_cols)
        .agg(
            *game_count_aggregates(),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .filter(game_rejection_reason().isNull())
        .select(*key_cols, *match_columns(), *details, *labels)
    )
