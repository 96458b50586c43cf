"""Encode champion names as indexes and maintain the champion vocabulary."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    levenshtein,
    lit,
    sequence,
    struct,
    translate,
)

from draftlake.plans.joins import salted_join
from draftlake.plans.ranking import with_row_number
from draftlake.plans.sizing import broadcast_if_small, fits_broadcast
from draftlake.plans.workspace import materialize
from draftlake.sources.feeds import PRO


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from champion names to indexes, with optional aliases used by the ladder feed."""

    champions: DataFrame
    aliases: DataFrame | None = None

    def encode(
        self, picks: DataFrame, name_col: str = "champion", into: str = "champion_idx"
    ) -> DataFrame:
        """Add column `into` with the index of the champion in `name_col`, or null if unknown.

        Names must match exactly. Aliases are not resolved recursively or applied to source 'pro'.
        """
        if self.aliases is not None:
            aliases = self.aliases.selectExpr(
                "spelling AS _name", "champion AS _stands_for"
            )
            picks = self._look_up(
                picks, f"if(source = '{PRO}', NULL, {name_col})", aliases
            )
            name_col = f"coalesce(_stands_for, {name_col})"
        indexes = self.champions.selectExpr(
            "champion AS _name", f"champion_idx AS {into}"
        )
        return self._look_up(picks, name_col, indexes).drop("_stands_for")

    def spellings(self) -> DataFrame:
        """Return every known `spelling` with its canonical `champion` and `champion_idx`."""
        canonical = self.champions.withColumn("spelling", col("champion"))
        if self.aliases is None:
            return canonical
        return canonical.unionByName(self.aliases.join(self.champions, "champion"))

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(
            *[df for df in (self.champions, self.aliases) if df is not None]
        )

    def _look_up(self, picks: DataFrame, name_sql: str, lookup: DataFrame) -> DataFrame:
        """Left join `picks` to `lookup`, matching the SQL expression `name_sql` to `_name`."""
        if self._is_small:
            joined = picks.join(broadcast(lookup), expr(f"_name = {name_sql}"), "left")
        elif picks.isStreaming:
            # Salting needs a counting pass, which streams don't allow; batch size bounds the skew.
            joined = picks.join(lookup, expr(f"_name = {name_sql}"), "left")
        else:
            keyed_picks = picks.withColumn("_name", expr(name_sql))
            joined = salted_join(
                keyed_picks, lookup, ["_name"], spread_by="line_no", how="left"
            )
        return joined.drop("_name")


def build_vocabulary_from_names(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a vocabulary that indexes each name by its position in `names`."""
    if len(set(names)) != len(names):
        raise ValueError("a vocabulary must not list a name twice")
    rows = [(name, index) for index, name in enumerate(names)]
    return spark.createDataFrame(rows, "champion string, champion_idx bigint")


def build_vocabulary_from_picks(picks: DataFrame) -> DataFrame:
    """Build a vocabulary of the distinct names in `picks`, indexed from 0 in UTF-8 byte order."""
    names = picks.select("champion").dropna().distinct()
    numbered = with_row_number(names, "number", order=["champion"])
    return numbered.select("champion", (col("number") - 1).alias("champion_idx"))


def unknown_names(
    pro_raw: DataFrame, ladder_raw: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return out-of-vocabulary champion names with the number of picks and games affected."""
    columns = ("line_no", "champion", "played_at")
    picks = pro_raw.selectExpr(f"'{PRO}' AS source", "gameid", *columns).unionByName(
        ladder_raw.selectExpr("'ladder' AS source", "matchid AS gameid", *columns)
    )
    return (
        vocabulary.encode(picks.filter(col("champion").isNotNull()))
        .filter(col("champion_idx").isNull())
        .groupBy(col("source").alias("origin"), col("champion").alias("name"))
        .agg(
            count("*").alias("picks"),
            count_distinct("gameid").alias("games"),
            F.max("played_at").alias("last_played"),
        )
    )


def find_nearest_spellings(
    unknown: DataFrame, vocabulary: Vocabulary, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match each non-empty unknown name to the champion with the nearest spelling, if any.

    Uses Levenshtein distance, ignoring ASCII case; ties go to the lowest index. Strings within
    `max_edits` differ in length by at most that much, so blocking on length misses no matches.
    """
    names = (
        unknown.filter(col("name") != "")
        .groupBy("name")
        .agg(F.sum("picks").alias("picks"))
    )
    length = F.length("spelling")
    known_spellings = vocabulary.spellings().withColumn(
        "length", explode(sequence(length - max_edits, length + max_edits))
    )
    distance = levenshtein(
        _ascii_lower("name"), _ascii_lower("spelling"), threshold=max_edits
    )
    join_condition = (F.length("name") == col("length")) & (distance >= 0)
    candidate = struct(distance.alias("edits"), "champion_idx", "champion")
    return (
        names.join(
            broadcast_if_small(materialize(known_spellings)), join_condition, "left"
        )
        .groupBy("name", "picks")
        .agg(F.min(candidate).alias("nearest"))
        .select("name", "picks", "nearest.champion", "nearest.edits")
    )


def extended_vocabulary(champions: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Append names that have no fuzzy match to the vocabulary, preserving existing indexes."""
    unmatched = suggestions.filter(col("champion").isNull()).select("name")
    max_idx = champions.agg(coalesce(F.max("champion_idx"), lit(-1))).scalar()
    new_entries = with_row_number(unmatched, "number", order=["name"]).select(
        col("name").alias("champion"),
        (max_idx + col("number")).alias("champion_idx"),
        lit(True).alias("is_new"),
    )
    existing_entries = champions.select(
        "champion", "champion_idx", lit(False).alias("is_new")
    )
    return existing_entries.unionByName(new_entries)


def _ascii_lower(column: str) -> Column:
    return translate(column, ascii_uppercase, ascii_lowercase)
