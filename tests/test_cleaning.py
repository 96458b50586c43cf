"""Tests for raw pick validation, using synthetic games and data quality errors."""

import pyarrow.parquet as pq
import pytest

from draftlake.errors import DataQualityError
from draftlake.jobs import matches, quality
from draftlake.jobs.quality_sql import REJECTED_GAMES_SQL
from draftlake.operators.quality import summarize_game_sizes
from draftlake.operators.team_lists import build_team_list_parts, merge_team_list_parts
from draftlake.operators.vocabulary import Vocabulary
from tests.awkward_tables import (
    CHAMPIONS,
    CHAMPION_INDEXES,
    add_line_numbers,
    make_pro_game,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
    make_input_table,
)


def update_row(rows, index, **updates):
    return [{**row, **updates} if i == index else row for i, row in enumerate(rows)]


def make_pro_table(spark, rows):
    return make_input_table(spark, "pro_picks", add_line_numbers(rows)[::-1])


@pytest.mark.parametrize(
    "job",
    [
        matches.pro_matches,
        matches.ladder_matches,
        quality.winner_disagreements,
        quality.example_shape_check,
    ],
)
def test_strict_jobs_fail_on_dirty_tables(spark, awkward_dir, job):
    with pytest.raises(DataQualityError):
        job(spark, awkward_dir, strict=True)


@pytest.mark.parametrize("regions", [["br"], ["kr", "KR"], []])
def test_invalid_regions_fail_before_reading_input(spark, regions):
    with pytest.raises(ValueError, match="regions"):
        matches.ladder_matches(spark, "/no/such/folder", regions=regions)


def test_matches_are_saved_with_their_quarantine_and_vocabulary(
    spark, awkward_dir, store
):
    matches_df = matches.all_matches(spark, awkward_dir, store.folder.path)
    assert all("/source=" in path for path in matches_df.inputFiles())
    assert_same_rows(
        store.read("rejected_games"), run_sql(REJECTED_GAMES_SQL, awkward_dir)
    )
    assert dict(collect_sorted_rows(store.read("vocabulary"))) == CHAMPIONS


def test_reports_undersized_and_oversized_games_even_when_totals_match(spark):
    rows = (
        make_pro_game("short")[:9]
        + (make_pro_game("long") * 2)[:11]
        + make_pro_game("")[:1]
    )
    assert collect_sorted_rows(summarize_game_sizes(make_pro_table(spark, rows))) == [
        (21, 20, 2, True, 1, 1)
    ]


def test_long_team_list_is_built_from_bounded_parts(spark, vocabulary):
    picks_df = make_input_table(
        spark,
        "pro_picks",
        add_line_numbers(make_pro_game("TBD")[:5] * 20, first=-50)[::-1],
    )
    parts_df = build_team_list_parts(picks_df, vocabulary.champions, part_lines=8)
    assert max(len(row.champions) for row in parts_df.collect()) == 8
    assert collect_sorted_rows(
        merge_team_list_parts(parts_df), "champions", "picks"
    ) == [(CHAMPION_INDEXES[:5] * 20, 100)]


def test_winner_disagreements_are_written_sorted_by_game_id(spark, awkward_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        files = sorted(quality.winner_disagreements(spark, awkward_dir).inputFiles())
    game_ids = [
        gameid for file in files for gameid in pq.read_table(file)["gameid"].to_pylist()
    ]
    assert len(files) > 1 and game_ids == sorted(game_ids)
