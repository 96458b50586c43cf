"""Tests for live tables with late data, duplicates and failures, using synthetic rows."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length, to_json

from draftlake.jobs import streams, streams_sql
from draftlake.jobs.inputs import Inputs
from draftlake.models.champion_index import ChampionIndex
from draftlake.models.synergy import SynergyModel
from draftlake.sources.keyed_table import KeyedTable
from draftlake.sources.tables import SCHEMAS, table_path
from draftlake.streaming.deliveries import live_delivered_matches
from draftlake.streaming.ladder_counts import (
    live_daily_champion_stats,
    live_feed_health,
)
from draftlake.streaming.ladder_games import live_matches, live_model_metrics
from draftlake.streaming.live_table import STATE_SETTINGS
from draftlake.streaming.replay import read_inbox
from draftlake.streaming.suggestions import live_suggestions
from tests.awkward_tables import (
    ALIASES,
    CHAMPION_INDEXES,
    NAMES,
    make_ladder_game,
    add_line_numbers,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    make_input_table,
)

# Maps each live table to its builder function, source table and required static inputs.
CONSUMERS = {
    "ladder_matches": (live_matches, "ladder_picks", "vocabulary"),
    "model_monitor": (
        live_model_metrics,
        "ladder_picks",
        "vocabulary",
        "synergy_model",
    ),
    "daily_champion_stats": (live_daily_champion_stats, "ladder_picks", "vocabulary"),
    "feed_health": (live_feed_health, "ladder_picks", "vocabulary"),
    "files_to_matches": (live_delivered_matches, "delivered_files", "vocabulary"),
    "pick_suggestions": (live_suggestions, "draft_requests", "synergy_model"),
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends ladder rows to the inbox and returns the updated live table."""

    def ingest(rows, build_table, *inputs):
        inbox = str(tmp_path / "inbox")
        make_input_table(spark, "ladder_picks", rows).write.mode("append").parquet(
            inbox
        )
        table = build_table(read_inbox(spark, inbox, SCHEMAS["ladder_picks"]), *inputs)
        table.catch_up()
        return table.read()

    return ingest


def make_dated_game(matchid):
    champions = [name for name in NAMES if name not in ALIASES][:10]
    return make_ladder_game(
        matchid, champions, played_at=datetime(2025, 1, 6, tzinfo=UTC)
    )


def test_game_is_emitted_when_complete_and_retracted_on_extra_rows(
    vocabulary, store, feed
):
    late_rows = add_line_numbers(make_ladder_game("a"), first=0)
    on_time_rows = add_line_numbers(make_ladder_game("b"), first=10)
    duplicate_rows = add_line_numbers(make_ladder_game("a"), first=20)

    def ingest(rows):
        return dict(
            collect_sorted_rows(
                feed(rows, live_matches, vocabulary, store), "gameid", "blue_champions"
            )
        )

    assert ingest(late_rows[3:] + on_time_rows) == {"b": CHAMPION_INDEXES[:5]}
    assert ingest(late_rows[:3]) == {
        "a": CHAMPION_INDEXES[:5],
        "b": CHAMPION_INDEXES[:5],
    }
    assert ingest(duplicate_rows[:1]) == {"b": CHAMPION_INDEXES[:5]}


def test_state_size_is_bounded_for_hot_key(spark, vocabulary, store, feed):
    for first_line_no in (0, 15_000):
        feed(
            add_line_numbers(make_ladder_game("hot") * 1_500, first_line_no),
            live_matches,
            vocabulary,
            store,
        )
    state_df = spark.read.format("statestore").load(store.folder / "stream")
    ((state_size,),) = state_df.select(length(to_json("value"))).collect()
    assert state_size < 2_000


def test_requests_are_deduplicated_before_state_store(
    spark, awkward_dir, store, tmp_path
):
    inbox = str(tmp_path / "inbox")
    request = {"request_id": 1, "allies": CHAMPION_INDEXES[:2]}
    make_input_table(spark, "draft_requests", [request] * 20_000).write.parquet(inbox)
    requests_df = read_inbox(spark, inbox, SCHEMAS["draft_requests"])
    table = live_suggestions(
        requests_df, Inputs(spark, awkward_dir).synergy_model, store
    )
    query = table.start(availableNow=True)
    query.awaitTermination()
    metrics = query.recentProgress[0].stateOperators[0].customMetrics
    assert metrics["numDroppedDuplicateRows"] < 10 and metrics["rocksdbPutCount"] == 1
    assert table.read().count() == 5
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_small_state_does_not_preallocate_disk_space(
    spark, vocabulary, store, tmp_path
):
    inbox = str(tmp_path / "inbox")
    make_input_table(
        spark, "ladder_picks", add_line_numbers(make_ladder_game("a"))
    ).write.parquet(inbox)
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    picks_df = read_inbox(spark, inbox, SCHEMAS["ladder_picks"])
    query = live_daily_champion_stats(picks_df, vocabulary, store).start()
    try:
        query.processAllAvailable()
        allocated_bytes = [
            512 * file.stat().st_blocks
            for file in set(local_dir.rglob("MANIFEST-*")) - existing_manifests
        ]
    finally:
        query.stop()
    assert allocated_bytes and max(allocated_bytes) < 1_000_000


def test_catch_up_leaves_no_changelog_to_replay(vocabulary, store, feed):
    game = make_dated_game("a")
    required_columns = ("matchid", "teamid", "champion", "result", "played_at")
    invalid_rows = [{**game[0], name: None} for name in required_columns] + [
        {**game[0], "matchid": ""}
    ]
    for rows in (game * 2 + invalid_rows, game + make_dated_game("b")):
        totals_df = feed(
            add_line_numbers(rows), live_daily_champion_stats, vocabulary, store
        )
    assert (
        collect_sorted_rows(totals_df, "picks", "wins") == [(2, 0)] * 5 + [(2, 2)] * 5
    )
    suffixes = {file.suffix for file in Path(store.folder / "stream/state").rglob("*")}
    assert ".zip" in suffixes and ".changelog" not in suffixes


def test_stream_can_switch_between_default_and_available_now_triggers(
    spark, vocabulary, store, tmp_path
):
    inbox, rows = str(tmp_path / "inbox"), []
    for matchid, trigger in (("a", {}), ("b", {"availableNow": True}), ("c", {})):
        rows += make_dated_game(matchid)
        make_input_table(spark, "ladder_picks", add_line_numbers(rows)).write.mode(
            "append"
        ).parquet(inbox)
        picks_df = read_inbox(spark, inbox, SCHEMAS["ladder_picks"])
        table = live_daily_champion_stats(picks_df, vocabulary, store)
        query = table.start(**trigger)
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(table.read(), "picks") == [(3,)] * 10


@pytest.mark.parametrize("name", CONSUMERS)
def test_results_are_unaffected_by_out_of_order_rows_and_batch_retries(
    spark, awkward_dir, store, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("draftlake.sources.store.PARTS_PER_TIER", 2)
    build_table, source, *input_names = CONSUMERS[name]
    inputs = Inputs(spark, awkward_dir)
    inbox = str(tmp_path / "inbox")
    rows = inputs.table(source).toArrow()
    split_idx = len(rows) * 9 // 10
    for chunk in (rows[:split_idx], rows[split_idx::2], rows[split_idx + 1 :: 2]):
        spark.createDataFrame(chunk).coalesce(1).write.mode("append").parquet(inbox)
    stream_df = read_inbox(spark, inbox, SCHEMAS[source], max_files_per_batch=1)
    table = build_table(
        stream_df, *[getattr(inputs, name) for name in input_names], store
    )

    def fail_after_commit(batch_df, metadata):
        table.apply(batch_df, metadata)
        if metadata["batch_id"] == 1:
            raise RuntimeError("stopped between the table's commit and the stream's")

    with pytest.raises(StreamingQueryException, match="stopped between"):
        replace(table, apply=fail_after_commit).catch_up()
    table.catch_up()
    assert store.notes["batch_id"] == 2
    reference_sql = getattr(streams_sql, f"STREAM_{name.upper()}_SQL")
    assert_same_rows(table.read(), run_sql(reference_sql, awkward_dir))


def test_rerunning_completed_replay_is_idempotent(spark, awkward_dir, store):
    expected = run_sql(streams_sql.STREAM_FILES_TO_MATCHES_SQL, awkward_dir)
    for num_batches in (2, 3):
        result_df = streams.stream_files_to_matches(
            spark, awkward_dir, store.folder.path, num_batches
        )
        assert_same_rows(result_df, expected)
    for table_name in ("rejected_files", "malformed_records", "rejected_games"):
        quarantine_df = store.read(table_name)
        assert quarantine_df.count() == quarantine_df.distinct().count() > 0


def test_partitioned_table_is_streamed_in_place(spark, awkward_dir, store, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    source_dir = str(tmp_path / "growing")
    for name in ("champions", "champion_aliases"):
        inputs.table(name).write.parquet(table_path(source_dir, name))
    for condition in ("line_no < 3003", "line_no >= 3003"):
        picks_df = inputs.table("ladder_picks").filter(condition)
        picks_df.write.parquet(
            table_path(source_dir, "ladder_picks"), "append", partitionBy="region"
        )
        result_df = streams.stream_ladder_matches(
            spark, source_dir, store.folder.path, in_place=True
        )
    assert_same_rows(
        result_df, run_sql(streams_sql.STREAM_LADDER_MATCHES_SQL, awkward_dir)
    )
    assert store.notes["batch_id"] == 1 and not store.folder.exists("inbox")


def test_monitor_counts_games_with_champions_unknown_to_model(vocabulary, store, feed):
    stale_model = SynergyModel.random(
        ChampionIndex(np.array(CHAMPION_INDEXES[:10])), seed=0
    )
    rows = add_line_numbers(
        make_ladder_game("known") + make_ladder_game("newer", NAMES[1:11])
    )
    assert collect_sorted_rows(
        feed(rows, live_model_metrics, vocabulary, stale_model, store), "games"
    ) == [(1,)]
    assert collect_sorted_rows(store.read("unscored_games")) == [("europe", None, 1)]
    assert collect_sorted_rows(
        feed(rows[-1:], live_model_metrics, vocabulary, stale_model, store), "games"
    ) == [(1,)]
    assert store.read("unscored_games").isEmpty()


def test_retracted_game_triggers_single_score_lookup(
    vocabulary, store, feed, monkeypatch
):
    lookup_calls = []
    original_lookup = KeyedTable.lookup
    monkeypatch.setattr(
        KeyedTable,
        "lookup",
        lambda *args: lookup_calls.append(1) or original_lookup(*args),
    )
    model = SynergyModel.random(ChampionIndex(np.array(CHAMPION_INDEXES)), seed=0)
    batch_counts = []
    for rows in (
        make_ladder_game("hot"),
        make_ladder_game("hot") * 50,
        make_ladder_game("hot") + make_ladder_game("x") * 2,
    ):
        metrics_df = feed(
            add_line_numbers(rows, 1_000 * len(batch_counts)),
            live_model_metrics,
            vocabulary,
            model,
            store,
        )
        batch_counts.append((metrics_df.count(), len(lookup_calls)))
    assert batch_counts == [(1, 0), (0, 1), (0, 1)]


def test_restarted_stream_ingests_new_source_file(spark, awkward_dir, store, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    source_dir = str(tmp_path / "growing")
    inputs.table("champion_vectors").write.parquet(
        table_path(source_dir, "champion_vectors")
    )
    for condition in ("request_id < 100", "request_id >= 90"):
        requests_df = inputs.table("draft_requests").filter(condition).coalesce(1)
        requests_df.write.parquet(table_path(source_dir, "draft_requests"), "append")
        result_df = streams.stream_pick_suggestions(
            spark, source_dir, store.folder.path, waves=2, state_partitions=3
        )
    assert_same_rows(
        result_df, run_sql(streams_sql.STREAM_PICK_SUGGESTIONS_SQL, awkward_dir)
    )
    state_metadata_df = spark.read.format("state-metadata").load(
        store.folder / "stream"
    )
    assert store.notes["batch_id"] == 3 and state_metadata_df.first().numPartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    with pytest.raises(ValueError, match="in_place=False"):
        streams.stream_pick_suggestions(
            spark, source_dir, store.folder.path, in_place=True
        )
