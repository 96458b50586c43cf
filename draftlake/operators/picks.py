"""Standardize both feeds to a common picks schema so they can share downstream logic.

The schema has `source`, `gameid`, `league`, `line_no` (any sortable type), `is_blue` (null if the
side is neither Blue nor Red), `won` and `champion`. Other feed columns pass through.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from draftlake.sources.feeds import PRO, PRO_FIELDS, REGIONS, validate_regions

# Blue's team ID in the ladder feed, and the league assigned to ladder games from every region.
BLUE_TEAM_ID = 100
LADDER_LEAGUE = "KRChallenger"


def is_complete_pro_row() -> Column:
    """Check that a raw tournament row has all six required fields. Team summary rows don't."""
    conditions = [
        field.name + (" IS NOT NULL" if field.parse else " != ''")
        for field in PRO_FIELDS
    ]
    return expr(" AND ".join(conditions))


def standardize_pro_picks(raw: DataFrame) -> DataFrame:
    """Map complete tournament rows to the picks schema. Any result other than 1 is a loss."""
    columns = {
        "source": lit(PRO),
        "is_blue": expr("CASE side WHEN 'Blue' THEN true WHEN 'Red' THEN false END"),
        "won": expr("result = 1"),
    }
    return raw.filter(is_complete_pro_row()).withColumns(columns).drop("side", "result")


def standardize_ladder_picks(
    raw: DataFrame, regions: Iterable[str] = REGIONS, league: str = LADDER_LEAGUE
) -> DataFrame:
    """Map ladder rows in `regions` with a match ID to the picks schema. Non-Blue teams are Red."""
    row_filter = col("region").isin(*validate_regions(regions)) & (col("matchid") != "")
    return (
        raw.filter(row_filter)
        .withColumnsRenamed({"region": "source", "matchid": "gameid", "result": "won"})
        .withColumns({"league": lit(league), "is_blue": col("teamid") == BLUE_TEAM_ID})
        .drop("teamid")
    )


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union the sources by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
