"""Integration tests for multi-step and chained jobs, using synthetic games."""

import json

import numpy as np
import pytest

from draftlake.jobs import (
    advice,
    imports,
    matches,
    quality,
    scoring,
    statistics,
)
from draftlake.jobs.inputs import Inputs
from draftlake.jobs.quality_sql import EXTEND_VOCABULARY_SQL
from tests import awkward_tables, plain_models
from tests.awkward_tables import (
    CHAMPION_INDEXES,
    NAMES,
    as_csv,
    make_ladder_game,
    add_line_numbers,
    make_pro_game,
)
from tests.support import collect_sorted_rows


def test_statistics_jobs_run_on_games_imported_from_csv(
    spark, awkward_dir, store, tmp_path
):
    extra_fields = {
        "ban": "DrEmber",
        "tier": "apex",
        "player_id": 7,
        "played_at": "2025-01-05 23:30:00",
    }
    rows = make_ladder_game("a", **extra_fields) + make_ladder_game(
        "b", NAMES[1:11], played_at="2025-01-06T00:30:00+02:00"
    )
    path = tmp_path / "kr.csv"
    path.write_text(
        as_csv(rows, ["matchID", "teamID", "champion", "result", *extra_fields])
    )
    imports.csv_to_statistics(spark, awkward_dir, store.folder.path, {"kr": str(path)})
    stats_df = statistics.champion_stats(
        spark, awkward_dir, games_dir=store.folder.path
    )
    actual = collect_sorted_rows(stats_df, "champion_idx", "picks", "ban_rate")
    assert (actual[0], actual[3]) == (
        (CHAMPION_INDEXES[0], 1, 0.0),
        (CHAMPION_INDEXES[3], 2, 0.5),
    )
    picks_df = store.read("picks").selectExpr(
        "gameid", "tier", "player_id", "string(played_day) AS day"
    )
    assert collect_sorted_rows(picks_df.distinct()) == [
        ("a", "apex", 7, "2025-01-05"),
        ("b", None, None, "2025-01-05"),
    ]


def test_repairs_and_pairing_recover_games(spark, tmp_path, store):
    duplicate_pick_rows = make_pro_game("twins")
    nonbinary_result_rows = make_pro_game("two is a loss")
    duplicate_pick_rows[1], nonbinary_result_rows[9] = duplicate_pick_rows[0], {
        **nonbinary_result_rows[9],
        "result": 2,
    }
    rows = [
        *duplicate_pick_rows,
        *nonbinary_result_rows,
        *(make_pro_game("repeated") * 2)[:11],
        *make_pro_game("misspelt", ["abrax", *NAMES[1:10]]),
        *make_pro_game("TBD") + make_pro_game("TBD", league="South"),
    ]
    data_dir = awkward_tables.write(
        tmp_path / "tables", pro_picks=add_line_numbers(rows), ladder_picks=[]
    )
    repairs_df = quality.repair_rejected_games(spark, data_dir, store.folder.path)
    assert collect_sorted_rows(
        repairs_df, "gameid", "dropped_rows", "renamed_rows", "reason", "blue_champions"
    ) == [
        ("TBD", 0, 0, "row_count", None),
        ("misspelt", 0, 1, None, CHAMPION_INDEXES[:5]),
        ("repeated", 1, 0, None, CHAMPION_INDEXES[:5]),
    ]
    assert (
        matches.all_matches(spark, data_dir)
        .unionByName(store.read("recovered_games"))
        .count()
        == 4
    )
    assert collect_sorted_rows(
        matches.paired_teams(spark, data_dir), "gameid", "recovered", "shared_id"
    ) == [
        *[("TBD", True, True)] * 2,
        ("repeated", True, False),
        ("twins", False, False),
        ("two is a loss", False, False),
    ]


def test_drift_counts_games_that_stale_model_cannot_score(spark, awkward_dir, store):
    inputs = Inputs(spark, awkward_dir)
    stale_vectors_df = inputs.table("champion_vectors").filter(
        f"champion_idx != {CHAMPION_INDEXES[-1]}"
    )
    layers_df = inputs.table("dense_layers")
    store.commit(
        {
            "synergy_vectors": stale_vectors_df,
            "neural_vectors": stale_vectors_df,
            "dense_layers": layers_df,
        }
    )
    drift_df = scoring.model_drift_by_patch(spark, awkward_dir, store.folder.path)
    unscored_df = inputs.games().filter(
        f"array_contains(blue_champions || red_champions, {CHAMPION_INDEXES[-1]})"
    )
    expected_counts = inputs.games().count() - unscored_df.count(), unscored_df.count()
    totals_df = drift_df.groupBy("model").sum("games", "unscored_games")
    assert (
        collect_sorted_rows(totals_df)
        == [("neural", *expected_counts), ("synergy", *expected_counts)]
        and min(expected_counts) > 0
    )


def test_win_probabilities_match_brute_force_scoring(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    vectors, *layers = inputs.neural_model.weights
    weights = [np.vstack([vectors, vectors.mean(axis=0)]), *layers]
    codes = [*inputs.index.codes]

    def predict_win_probability(*teams):
        ally_indexes, enemy_indexes = (
            [*map(codes.index, team), *[-1] * (5 - len(team))] for team in teams
        )
        logits, _ = plain_models.neural_forward_backward(
            weights,
            np.array([ally_indexes + enemy_indexes, enemy_indexes + ally_indexes]),
            np.zeros(2),
        )
        return np.mean(plain_models.sigmoid(logits * [1, -1]))

    expected = []
    requests_df = inputs.table("draft_requests").distinct()
    for request_id, *champion_lists in collect_sorted_rows(
        requests_df, "request_id", "allies", "enemies", "bans"
    ):
        allies, enemies, bans = (
            [x for x in dict.fromkeys(champions or ()) if x in codes]
            for champions in champion_lists
        )
        if len(allies) < 5 and len(enemies) <= 5:
            candidates = [code for code in codes if code not in allies + enemies + bans]
            ranked = sorted(
                (-predict_win_probability([*allies, code], enemies), code)
                for code in candidates
            )
            for rank, (negated_probability, code) in enumerate(ranked[:5], 1):
                expected.append(
                    (
                        request_id,
                        rank,
                        code,
                        predict_win_probability(allies, enemies),
                        -negated_probability,
                    )
                )
    actual = collect_sorted_rows(advice.draft_win_probabilities(spark, awkward_dir))
    assert actual == [pytest.approx(row, rel=0, abs=1e-12) for row in expected]
