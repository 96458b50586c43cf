"""Streaming aggregations over the raw ladder feed."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, unix_micros

from draftlake.functions.dates import utc_day
from draftlake.operators.champion_stats import pick_and_win_aggregates, win_rate
from draftlake.operators.vocabulary import Vocabulary
from draftlake.plans.copies import deduplicate
from draftlake.sources.feeds import REGIONS
from draftlake.sources.store import Store
from draftlake.streaming.live_table import LiveTable, live_aggregate

MICROSECONDS_PER_HOUR = 3_600_000_000


def live_daily_champion_stats(
    raw: DataFrame, vocabulary: Vocabulary, store: Store
) -> LiveTable:
    """Build a live table of pick and win counts per region, day played and champion.

    There is no watermark because duplicate picks must be dropped however late they arrive.
    """
    dedup_key = ["region", "matchid", "teamid", "champion_idx", "result", "played_at"]
    group_key = ["region", "played_day", "champion_idx"]
    filtered = raw.filter(col("region").isin(*REGIONS) & (col("matchid") != ""))
    totals = (
        deduplicate(
            _encode_ladder_picks(filtered, vocabulary).select(*dedup_key).dropna(),
            key=dedup_key,
        )
        .withColumns({"played_day": utc_day("played_at"), "won": col("result")})
        .groupBy(*group_key)
        .agg(*pick_and_win_aggregates())
        .select("*", win_rate())
    )
    return live_aggregate(totals, group_key, store, "daily_champion_stats")


def live_feed_health(
    raw: DataFrame, vocabulary: Vocabulary, store: Store, late_hours: int = 24
) -> LiveTable:
    """Build a live table counting incomplete, unencodable and late rows by region and fetch day."""
    required_columns = ("matchid", "teamid", "champion", "result")
    is_unknown_champion = col("champion").isNotNull() & col("champion_idx").isNull()
    delay_micros = unix_micros("fetched_at") - unix_micros("played_at")
    totals = (
        _encode_ladder_picks(raw, vocabulary)
        .groupBy("region", utc_day("fetched_at").alias("fetch_day"))
        .agg(
            count("*").alias("rows_in"),
            count_if(reduce(or_, map(isnull, required_columns))).alias(
                "incomplete_rows"
            ),
            count_if(is_unknown_champion).alias("unknown_rows"),
            count_if(delay_micros > late_hours * MICROSECONDS_PER_HOUR).alias(
                "late_rows"
            ),
            F.max("played_at").alias("newest_played"),
        )
    )
    return live_aggregate(totals, ["region", "fetch_day"], store, "feed_health")


def _encode_ladder_picks(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return vocabulary.encode(raw.withColumn("source", lit("ladder")))
