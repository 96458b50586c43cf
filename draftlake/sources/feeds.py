"""CSV column definitions for the tournament ("pro") and ranked ladder feeds."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column

from draftlake.functions.csv_text import (
    parse_bigint,
    parse_count,
    parse_flag,
    parse_instant,
    parse_tinyint,
)

PRO = "pro"
# The ladder regions that are ingested.
REGIONS = ("kr", "na", "eu", "europe")


class CsvField(NamedTuple):
    """A CSV column: its exact header and an optional parser that returns null for invalid input."""

    header: str
    parse: Callable[[Column], Column] | None = None

    @property
    def name(self) -> str:
        return self.header.lower()

    def typed(self, text: Column) -> Column:
        return self.parse(text) if self.parse else text


PRO_FIELDS = (
    CsvField("gameid"),
    CsvField("league"),
    CsvField("side"),
    CsvField("position"),
    CsvField("champion"),
    CsvField("result", parse_tinyint),
)
LADDER_FIELDS = (
    CsvField("matchID"),
    CsvField("teamID", parse_bigint),
    CsvField("champion"),
    CsvField("result", parse_flag),
)
# Optional columns in either feed, used for statistics when present.
DETAIL_FIELDS = (
    CsvField("position"),
    CsvField("ban"),
    CsvField("patch"),
    CsvField("tier"),
    CsvField("player_id", parse_bigint),
    CsvField("played_at", parse_instant),
    CsvField("kills", parse_count),
)


def validate_regions(regions: str | Iterable[str]) -> tuple[str, ...]:
    """Return the deduplicated regions; raise ValueError if none are given or any is unsupported."""
    selected = (regions,) if isinstance(regions, str) else tuple(dict.fromkeys(regions))
    if not selected or not set(selected) <= set(REGIONS):
        raise ValueError(f"regions must be chosen from {REGIONS}, got {selected}")
    return selected
