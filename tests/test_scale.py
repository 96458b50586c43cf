"""Check scalability properties of query plans that results on small data would not reveal."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from draftlake import session
from draftlake.cli import all_jobs
from draftlake.jobs import (
    advice,
    advice_sql,
    matches,
    matches_sql,
    quality,
    quality_sql,
    scoring,
    statistics,
)
from draftlake.jobs.inputs import Inputs
from draftlake.operators.datasets import split_train_test
from draftlake.operators.games import _repartition_by_game, build_valid_games
from draftlake.plans import sizing
from draftlake.plans.joins import salted_join
from draftlake.plans.ranking import with_row_number
from draftlake.plans.sizing import BROADCAST_ROWS_SETTING, fits_broadcast
from draftlake.plans.slicing import cut, compute_range_boundaries
from draftlake.sources.tables import SCHEMAS, table_path
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
    get_reference_sql,
)

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}
NO_BROADCASTS = {BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


def capture_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def largest_partition_share(df):
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("games", [300, 1_200])
def test_picks_per_task_stay_bounded_as_input_grows(spark, monkeypatch, games):
    columns = [
        *["'kr' source", "'L' league", "cast(NULL AS int) file_id", "id line_no"],
        f"string(least(id div 10, {games})) gameid",
        *["id % 10 < 5 is_blue", "id % 10 < 5 won", "id % 7 champion_idx"],
    ]
    picks = spark.range(15 * games).selectExpr(*columns)
    expected = build_valid_games(picks, ["file_id"])
    monkeypatch.setattr("draftlake.operators.games.PICKS_PER_TASK", 500)
    actual = build_valid_games(picks, ["file_id"])
    assert_same_rows(actual, expected)
    assert actual.count() == games and largest_partition_share(actual) * games < 60
    repartitioned = _repartition_by_game(picks, ["file_id", "source", "gameid"])
    assert repartitioned.count() == 10 * games


def test_meta_diversity_is_unchanged_by_task_size_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("draftlake.operators.games.PICKS_PER_TASK", 200)
    expected = run_sql(get_reference_sql(statistics.meta_diversity), awkward_dir)
    assert_same_rows(statistics.meta_diversity(spark, awkward_dir), expected)


def test_statistics_prune_unused_columns(spark, small_dir, capsys):
    plan = capture_plan(statistics.champion_matchups(spark, small_dir), capsys)
    scanned_columns = set(
        re.findall(r"(\w+):\w+[,>]", " ".join(re.findall(r"ReadSchema: .*", plan)))
    )
    assert "champion" in scanned_columns
    assert not scanned_columns & {
        "ban",
        "notes",
        "patch",
        "played_at",
        "player_id",
        "tier",
        "fetched_at",
    }
    assert "In(region" in plan


@pytest.mark.parametrize(
    "job",
    [scoring.synergy_predictions, scoring.neural_predictions, scoring.draft_features],
)
def test_scoring_does_not_shuffle(spark, small_dir, capsys, job):
    operators = extract_plan_operators(capture_plan(job(spark, small_dir), capsys))
    assert "Scan" in operators and "Exchange" not in operators
    assert operators.count("ArrowEvalPython") <= 1


def test_complete_team_uses_one_udf_evaluation_and_one_shuffle(
    spark, small_dir, capsys
):
    operators = extract_plan_operators(
        capture_plan(advice.complete_team(spark, small_dir), capsys)
    )
    assert operators.count("ArrowEvalPython") == operators.count("Exchange") == 1


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(job, statement, id=job.__name__)
        for job, statement in (
            (matches.game_picks, matches_sql.GAME_PICKS_SQL),
            (quality.suggest_aliases, quality_sql.SUGGEST_ALIASES_SQL),
            (
                advice.personal_pick_suggestions,
                advice_sql.PERSONAL_PICK_SUGGESTIONS_SQL,
            ),
            (advice.request_filtered_stats, advice_sql.REQUEST_FILTERED_STATS_SQL),
            (advice.lineup_history, advice_sql.LINEUP_HISTORY_SQL),
        )
    ],
)
def test_results_match_reference_sql_with_broadcasts_disabled(
    spark, awkward_dir, job, statement
):
    with settings(spark, NO_BROADCASTS):
        assert_same_rows(job(spark, awkward_dir), run_sql(statement, awkward_dir))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_skewed_keys_and_matches_plain_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(30_000).selectExpr(key_expr, "id")
    lookup = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    with settings(spark, FIXED_PARTITIONS):
        joined = salted_join(df, lookup, ["key"], spread_by="id", how=how)
        assert_same_rows(joined, df.join(lookup, "key", how))
        assert largest_partition_share(joined) < 0.09


def test_row_numbers_match_window_function_without_partition_skew(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 10 = 0, NULL, 1) team", "id % 3 tied", "id"
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("team").orderBy("tied", "id"))
        .cast("bigint")
    )
    with settings(spark, FIXED_PARTITIONS):
        numbered = with_row_number(df, "number", order=["tied", "id"], by=["team"])
        assert_same_rows(numbered, df.withColumn("number", row_number))
        assert largest_partition_share(numbered) < 0.12


def test_broadcasts_are_bounded_by_rows_and_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10_000)
    with settings(spark, {BROADCAST_ROWS_SETTING: 10}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(spark.range(6), spark.range(5))
        assert not fits_broadcast(spark.range(10**15))
        for wide_expr in (
            "space(10000)",
            "sequence(0, 2000)",
            "array(struct(space(10000)))",
        ):
            assert not fits_broadcast(spark.range(1).selectExpr(f"{wide_expr} AS wide"))


@pytest.mark.parametrize("value", ["id", "nullif(id % 4, 0)", "1", "bigint(NULL)"])
def test_range_slicing_assigns_each_row_to_exactly_one_slice(spark, value):
    df = spark.range(100).selectExpr("id", f"{value} AS value")
    slices = cut(df, "value", compute_range_boundaries(df, "value", 3))
    assert sorted(
        row for slice_df in slices for row in collect_sorted_rows(slice_df, "id")
    ) == collect_sorted_rows(df, "id")


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 100_000)
    input_bytes = sum(
        Path(table_path(small_dir, name)).stat().st_size for name in SCHEMAS
    )
    with settings(spark, {session.PARTITIONS_SETTING: 7}):
        session.configure_shuffle_partitions(spark, small_dir)
        assert spark.conf.get(session.PARTITIONS_SETTING) == "7"
        spark.conf.unset(session.PARTITIONS_SETTING)
        session.configure_shuffle_partitions(spark, small_dir)
        assert int(spark.conf.get(session.PARTITIONS_SETTING)) == input_bytes // 100_000


@pytest.fixture(scope="module")
def many_champions_dir(tmp_path_factory):
    tables = awkward_tables.generate_tables(random.Random(1))
    for code in range(200, 5_200):
        tables["champions"].append({"champion": f"Extra {code}", "champion_idx": code})
        tables["champion_vectors"].append(
            {**tables["champion_vectors"][0], "champion_idx": code}
        )
    return awkward_tables.write(tmp_path_factory.mktemp("many"), **tables)


@pytest.mark.parametrize(
    "name",
    """example_shape_check epoch_batches peek_batch examples_by_position save_and_load_splits
    personal_pick_suggestions lineup_history draft_features""".split(),
)
def test_jobs_without_champion_matrix_support_large_vocabulary(
    spark, many_champions_dir, name
):
    job = all_jobs()[name]
    with settings(spark, {sizing.MEMORY_BUDGET_SETTING: 1_000_000}):
        result = job(spark, many_champions_dir).toArrow()
    assert result.num_rows > 0
    if reference_sql := get_reference_sql(job):
        assert_same_rows(result, run_sql(reference_sql, many_champions_dir))


@pytest.fixture
def checkpointed_plans(spark, monkeypatch, capsys):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(capture_plan(df, capsys))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


def test_lineups_are_prefiltered_with_broadcasts_disabled(
    spark, small_dir, checkpointed_plans
):
    with settings(spark, NO_BROADCASTS):
        advice.lineup_history(spark, small_dir)
    assert any(re.search("Condition : .*sieve", plan) for plan in checkpointed_plans)


def test_split_and_evaluation_avoid_global_sort(
    spark, small_dir, checkpointed_plans, capsys
):
    evaluation = scoring.evaluate_models(spark, small_dir)
    assert not checkpointed_plans
    dataset = split_train_test(Inputs(spark, small_dir).games(), seed=0)
    (checkpointed_plan,) = checkpointed_plans
    assert "rangepartitioning" not in checkpointed_plan + capture_plan(
        evaluation, capsys
    ) + capture_plan(dataset, capsys)
