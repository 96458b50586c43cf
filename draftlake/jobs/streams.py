"""Streaming jobs that incrementally update a live table from an input table.

Rerunning a job with the same `output_dir` resumes from its checkpoint and processes any new input
files. By default, new rows are copied in `waves` batches, in arrival order. With `in_place`, the
job streams directly from the input directory; use that for large tables.
`state_partitions` is fixed by the first run, so size it for the total expected data volume.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from draftlake.jobs.inputs import Inputs
from draftlake.sources.store import Store
from draftlake.streaming.deliveries import live_delivered_matches
from draftlake.streaming.ladder_counts import (
    live_daily_champion_stats,
    live_feed_health,
)
from draftlake.streaming.ladder_games import live_matches, live_model_metrics
from draftlake.streaming.replay import WAVES, Feed
from draftlake.streaming.suggestions import live_suggestions


def stream_ladder_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = WAVES,
    in_place: bool = False,
    state_partitions: int | None = None,
) -> DataFrame:
    """Assemble ladder games from a stream of picks and maintain a table of the valid games.

    A game is emitted once all ten of its rows arrive, however late, and is retracted if an extra
    row follows. The table converges to the output of `ladder_matches`.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    consumer = partial(live_matches, vocabulary=inputs.vocabulary, store=store)
    feed = Feed(in_place, waves, state_partitions)
    return feed.run(data_dir, "ladder_picks", "line_no", store, consumer)


def stream_files_to_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = WAVES,
    in_place: bool = False,
) -> DataFrame:
    """Parse tournament and ladder CSV files into labelled games as they arrive.

    Games are assembled per file and appended exactly once. Rejected files, malformed records
    and invalid games are quarantined in the same commit.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    consumer = partial(
        live_delivered_matches, vocabulary=inputs.vocabulary, store=store
    )
    return Feed(in_place, waves).run(
        data_dir, "delivered_files", "file_id", store, consumer
    )


def stream_daily_champion_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = WAVES,
    in_place: bool = False,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain daily pick and win counts per champion from the deduplicated pick stream.

    Picks are counted on arrival, without waiting for a valid game, and grouped by the day played.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    consumer = partial(
        live_daily_champion_stats, vocabulary=inputs.vocabulary, store=store
    )
    feed = Feed(in_place, waves, state_partitions)
    return feed.run(data_dir, "ladder_picks", "line_no", store, consumer)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = WAVES,
    in_place: bool = False,
    state_partitions: int | None = None,
) -> DataFrame:
    """Monitor the ladder feed for late, incomplete and unknown-champion rows, per region and day.

    A row is late if it was fetched more than 24 hours after its game began.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    consumer = partial(live_feed_health, vocabulary=inputs.vocabulary, store=store)
    feed = Feed(in_place, waves, state_partitions)
    return feed.run(data_dir, "ladder_picks", "line_no", store, consumer)


def stream_pick_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = WAVES,
    in_place: bool = False,
    state_partitions: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Generate synergy suggestions for incoming draft requests, processing each exactly once.

    The table converges to the output of `recommend_synergy_picks`.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    store = Store(spark, output_dir)
    consumer = partial(live_suggestions, model=inputs.synergy_model, store=store)
    feed = Feed(in_place, waves, state_partitions)
    return feed.run(data_dir, "draft_requests", "request_id", store, consumer)


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    waves: int = WAVES,
    in_place: bool = False,
    state_partitions: int | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Track the synergy model's weekly accuracy on incoming games to detect model drift.

    Returns one row per region and week. A game invalidated by a later row is retracted.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    store = Store(spark, output_dir)
    consumer = partial(
        live_model_metrics,
        vocabulary=inputs.vocabulary,
        model=inputs.synergy_model,
        store=store,
    )
    feed = Feed(in_place, waves, state_partitions)
    return feed.run(data_dir, "ladder_picks", "line_no", store, consumer)
