"""Repair quarantined games that were rejected only for duplicate rows or misspelled names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnotnull, isnull, struct

from draftlake.conventions import GAME_KEY
from draftlake.operators.games import find_invalid_games, build_valid_games
from draftlake.operators.picks import (
    union_sources,
    standardize_ladder_picks,
    standardize_pro_picks,
)
from draftlake.operators.vocabulary import Vocabulary
from draftlake.plans.joins import lookup_join
from draftlake.plans.workspace import materialize

# Rows that differ only in these ingestion metadata columns are duplicates.
INGESTION_COLUMNS = ("line_no", "fetched_at")


def repair_games(
    pro_raw: DataFrame,
    ladder_raw: DataFrame,
    vocabulary: Vocabulary,
    suggestions: DataFrame,
) -> DataFrame:
    """Return one row per rejected game, with repair counts and the valid game or failure `reason`.

    Rows are deduplicated, keeping the first occurrence. Names that can't be encoded are then
    corrected using `suggestions` (name, champion). Full rows are shuffled only for rejected games,
    and duplicates are combined before the shuffle.
    """
    key_cols = list(GAME_KEY)
    picks = union_sources(
        standardize_pro_picks(_with_content_struct(pro_raw, "pro_row")),
        standardize_ladder_picks(_with_content_struct(ladder_raw, "ladder_row")),
    )
    picks = vocabulary.encode(picks)
    pick_cols = [*key_cols, "league", "is_blue", "won", "champion", "champion_idx"]
    deduplicated = materialize(
        lookup_join(
            picks,
            materialize(find_invalid_games(picks).select(key_cols)),
            key_cols,
            spread_by="line_no",
        )
        .groupBy(*pick_cols, "pro_row", "ladder_row")
        .agg(F.min("line_no").alias("line_no"), (count("*") - 1).alias("repeats"))
        .select(*pick_cols, "line_no", "repeats")
    )
    corrections = suggestions.join(vocabulary.champions, "champion")
    corrections = materialize(
        corrections.selectExpr("name AS champion", "champion_idx AS meant_idx")
    )
    repaired = lookup_join(
        deduplicated, corrections, ["champion"], spread_by="line_no", how="left"
    ).withColumns(
        {
            "renamed": isnull("champion_idx") & isnotnull("meant_idx"),
            "champion_idx": coalesce("champion_idx", "meant_idx"),
        }
    )
    return (
        repaired.groupBy(key_cols)
        .agg(
            F.sum("repeats").alias("dropped_rows"),
            count_if("renamed").alias("renamed_rows"),
        )
        .join(
            find_invalid_games(repaired).select(*key_cols, "reason"), key_cols, "left"
        )
        .join(build_valid_games(repaired), key_cols, "left")
    )


def _with_content_struct(raw: DataFrame, name: str) -> DataFrame:
    return raw.withColumn(name, struct(*raw.drop(*INGESTION_COLUMNS).columns))
