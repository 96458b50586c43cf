from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from draftlake.jobs import imports, streams
from draftlake.jobs.imports_sql import LADDER_REFETCH_UPSERT_SQL, PRO_MATCHES_UPSERT_SQL
from draftlake.plans.sizing import BROADCAST_ROWS_SETTING
from draftlake.sources.keyed_table import KeyedTable
from draftlake.sources.store import Store
from draftlake.sources.versions import Versioning
from tests.support import assert_same_rows, collect_sorted_rows, settings


def test_commit_replaces_or_appends_without_affecting_other_tables(spark, store):
    store.commit(replace={"a": spark.range(2), "b": spark.range(1)}, notes={"step": 1})
    store.commit(replace={"a": spark.range(5, 6)}, append={"c": spark.range(1)})
    store.commit(append={"c": spark.range(1, 2)})
    reopened = Store(spark, store.folder.path)
    assert [collect_sorted_rows(reopened.read(name)) for name in "abc"] == [
        [(5,)],
        [(0,)],
        [(0,), (1,)],
    ]
    assert reopened.notes == {"step": 1}
    with pytest.raises(KeyError):
        reopened.read("d")


def test_repeated_appends_are_compacted_without_losing_rows(spark, store, monkeypatch):
    monkeypatch.setattr("draftlake.sources.store.PARTS_PER_TIER", 3)
    part_counts = []
    for i in range(11):
        store.commit(append={"log": spark.range(i, i + 1)})
        part_counts.append(store.part_count("log"))
    assert part_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert collect_sorted_rows(store.read("log")) == collect_sorted_rows(
        spark.range(11)
    )


def test_failed_commit_leaves_store_unchanged(spark, store):
    store.write("a", spark.range(1))
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("string").alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            replace={"a": spark.range(9), "b": failing_df}, notes={"done": True}
        )
    assert collect_sorted_rows(store.read("a")) == [(0,)]
    assert "b" not in store and not store.notes


def test_overwrite_deletes_no_files_and_lists_superseded_paths(spark, tmp_path):
    unrelated_file = tmp_path / "mine.txt"
    unrelated_file.write_text("keep me")
    store = Store(spark, str(tmp_path))
    original_df = store.write("a", spark.range(1))
    store.write("a", spark.range(2))
    (superseded_path,) = store.superseded_paths()
    assert original_df.count() == 1 and unrelated_file.exists()
    assert all(Path(superseded_path).name in file for file in original_df.inputFiles())


def test_default_output_path_is_under_checkpoint_dir(spark):
    assert Store(spark).folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_merges_are_commutative_and_idempotent(spark, store, order, broadcast_rows):
    batches = [
        [("kept", None), ("raised", None), (None, 1)],
        [("raised", 2), (None, 3), ("added", 1)],
        [("raised", 1)],
    ]
    table = KeyedTable(store, "t", Versioning(["key"], ["version"]))
    expected = [(None, 3), ("added", 1), ("kept", None), ("raised", 2)]
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        for batch_idx in order:
            table.merge(
                spark.createDataFrame(batches[batch_idx], "key string, version int")
            )
        assert collect_sorted_rows(table.read()) == expected
        table.compact()
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(store.read_parts("t"))
            == expected
        )


def test_table_is_compacted_when_deltas_exceed_base_size(spark, store, monkeypatch):
    monkeypatch.setattr("draftlake.sources.keyed_table.MIN_COMPACTION_BYTES", 0)
    table = KeyedTable(store, "t", Versioning(["id"], ["version"]))
    part_counts = []
    for version, num_rows in enumerate([10_000, 6_000, 6_000]):
        table.merge(spark.range(num_rows).withColumn("version", lit(version)))
        part_counts.append(store.part_count("t"))
    assert part_counts == [1, 2, 1]
    assert collect_sorted_rows(store.read_parts("t").groupBy("version").count()) == [
        (0, 4_000),
        (2, 6_000),
    ]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (imports.ladder_refetch_upsert, ["matches", "rejected_fetches"]),
        (imports.pro_matches_upsert, ["matches", "rejected_deliveries"]),
        (streams.stream_ladder_matches, ["matches"]),
        (streams.stream_daily_champion_stats, ["daily_champion_stats"]),
        (streams.stream_feed_health, ["feed_health"]),
    ],
)
def test_stored_rows_match_job_result_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path, job, tables
):
    row_counts = []
    for _ in range(2):
        result, reader = job(spark, awkward_dir, str(tmp_path)), Store(
            spark, str(tmp_path)
        )
        assert_same_rows(reader.read(tables[0]), result)
        row_counts.append([reader.read_parts(name).count() for name in tables])
    assert row_counts[0] == row_counts[1]
