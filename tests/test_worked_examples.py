"""Tests that compare job output with hand-computed results for a small synthetic season.

Champion i has the one-element vectors [i / 8]. Picks are ordered top, jng, mid, bot and sup.

    week of   source  patch  games  Blue         Red        Blue wins  ban
    Jan 6     europe  41.9   20     0 1 2 3 4    5 6 7 8 9  15         11
    Jan 20    pro     41.10  19     10 6 7 8 9   0 1 2 3 4  14
    Jan 27    kr      41.10  1      1 0 2 3 9    5 6 7 8 4  0
"""

from datetime import UTC, date, datetime, timedelta
from math import exp, log, sqrt

import pytest

from draftlake.cli import all_jobs
from tests import awkward_tables
from tests.awkward_tables import make_ladder_game, add_line_numbers, make_pro_game
from tests.support import collect_sorted_rows

JAN_6, JAN_20, JAN_27 = (date(2025, 1, day) for day in (6, 20, 27))
FIRST_DAY = datetime(2025, 1, 6, tzinfo=UTC)
LAST_DAY = datetime(2025, 2, 2, 23, tzinfo=UTC)
# Log loss and predicted probability for a correct prediction with a logit of 1.
LOSS, CHANCE = log(1 + exp(-1)), 1 / (1 + exp(-1))


def to_champion_names(*champion_indexes):
    return [f"c{idx}" for idx in champion_indexes]


def season():
    europe_fields = {"played_at": FIRST_DAY, "patch": "41.9", "ban": "c11"}
    ladder = [
        r
        for n in range(20)
        for r in make_ladder_game(
            f"L{n}", to_champion_names(*range(10)), n < 15, **europe_fields
        )
    ]
    korea_fields = {"played_at": LAST_DAY, "patch": "41.10", "region": "kr"}
    ladder += make_ladder_game(
        "L0", to_champion_names(1, 0, 2, 3, 9, 5, 6, 7, 8, 4), False, **korea_fields
    )
    ladder = [{**row, "player_id": idx % 10 + 1} for idx, row in enumerate(ladder)]
    ladder[201]["player_id"] = 3
    ladder += [
        {"region": "br", "matchid": "X", "champion": "C1 ", "played_at": None}
    ] * 2
    pro = {"played_at": FIRST_DAY + timedelta(days=14), "patch": "41.10"}
    draft = to_champion_names(10, 6, 7, 8, 9, 0, 1, 2, 3, 4)
    pro = [
        row for n in range(19) for row in make_pro_game(f"P{n}", draft, n < 14, **pro)
    ]
    pro = [
        {**row, "teamname": "Foxes" if row["side"] == "Blue" else "Owls"} for row in pro
    ]

    # These teams have synergy scores of 1 and 0. The neural model's logit is Blue's first vector
    # minus Red's first vector, plus a bias of 0.5.
    strong_team, weak_team = [8, 4, 0, 0, 0], [0] * 5
    examples = [(strong_team, 1)] * 12 + [(weak_team, 0), (strong_team, 0)]
    return {
        "champions": [{"champion": f"c{n}", "champion_idx": n} for n in range(12)],
        "champion_aliases": [],
        "champion_vectors": [
            {"champion_idx": n, "synergy_vec": [n / 8], "neural_vec": [n / 8]}
            for n in range(12)
        ],
        "dense_layers": [
            {"layer": 0, "unit": 0, "w": [1, 0, 0, 0, 0, -1, 0, 0, 0, 0], "bias": 0.5}
        ],
        "ladder_picks": add_line_numbers(ladder),
        "pro_picks": add_line_numbers(pro),
        "saved_examples": [
            {"example_id": n, "split": "train", "result_binary": label}
            | {"blue_champions": blue_team, "red_champions": weak_team}
            for n, (blue_team, label) in enumerate(examples)
        ],
        "draft_requests": [
            {"request_id": 1, "allies": [2], "enemies": [6], "bans": [11]}
            | {"player_id": 1, "requested_at": LAST_DAY, "region": "europe"},
            {
                "request_id": 2,
                "allies": [0, 1, 2, 3, 4],
                "enemies": [10],
                "tier": "none",
            },
        ],
        "delivered_files": [
            {"file_id": 1, "feed": "kr"}
            | {
                "content": "matchID,teamID,champion,result,x\ng,100,1,TRUE,\n7,-5,1.5,false,\n"
            }
        ],
    }


# Maps each job to (filter condition, selected columns, expected rows).
EXPECTED_RESULTS = {
    "champion_stats": (
        "champion_idx IN (0, 5, 11)",
        "champion_idx picks wins win_rate pick_rate ban_rate",
        [
            (0, 40, 20, 0.5, 1, 0),
            (5, 21, 6, 6 / 21, 21 / 40, 0),
            (11, 0, 0, None, 0, 0.5),
        ],
    ),
    "champion_position_stats": (
        "champion_idx = 0",
        "position picks wins position_share is_main",
        [("jng", 1, 0, 1 / 40, False), ("top", 39, 20, 39 / 40, True)],
    ),
    "side_win_rates": (
        "source != 'pro'",
        "source games blue_win_rate std_error majority_accuracy",
        [("europe", 20, 0.75, sqrt(0.75 * 0.25 / 20), 75), ("kr", 1, 0, 0, 100)],
    ),
    "champion_stats_by_filter": (
        "champion_idx = 5 AND open_filters = 6",
        "played_month games picks wins pick_rate",
        [(date(2025, 1, 1), 39, 20, 5, 20 / 39), (date(2025, 2, 1), 1, 1, 1, 1)],
    ),
    "patch_tier_list": (
        "patch = '41.9' AND position = 'top'",
        "place champion_idx wins score",
        [(1, 0, 15, 0.531295), (2, 5, 5, 0.111860)],
    ),
    "weekly_champion_trends": (
        "champion_idx IN (0, 5)",
        "champion_idx week_start picks win_rate prior_pick_rate prior_win_rate",
        [
            (0, JAN_6, 20, 0.75, None, None),
            (0, JAN_20, 19, 5 / 19, None, None),
            (0, JAN_27, 1, 0, 1, 5 / 19),
            (5, JAN_6, 20, 0.25, None, None),
            (5, JAN_27, 1, 1, 0, None),
        ],
    ),
    "patch_movers": (
        "true",
        "patch prior_patch direction champion_idx pick_rate prior_pick_rate",
        [("41.10", "41.9", "down", 5, 0.05, 1), ("41.10", "41.9", "up", 10, 0.95, 0)],
    ),
    "meta_diversity": (
        "source = 'europe'",
        "games champions_used effective_champions top_ten_share lineups",
        [(20, 10, 10, 1, 2)],
    ),
    "pro_vs_ladder_meta": (
        "champion_idx IN (0, 10, 11)",
        "champion_idx pro_win_rate ladder_win_rate pro_presence ladder_presence presence_ratio",
        [
            (0, 5 / 19, 15 / 21, 1, 1, 1),
            (10, 14 / 19, None, 1, 0, None),
            (11, None, None, 0, 20 / 21, 0),
        ],
    ),
    "champion_matchups": (
        "champion_idx = 0 AND opponent_idx IN (1, 4, 5, 10)",
        "opponent_idx meetings wins",
        [(4, 1, 0), (5, 21, 15), (10, 19, 5)],
    ),
    # Champion 10 also beats 0, but has only 19 matchups; mid and bot win rates are exactly 50%.
    "counter_picks": (
        "true",
        "position champion_idx counter_idx meetings counter_wins",
        [("jng", 6, 1, 39, 20), ("sup", 9, 4, 40, 21), ("top", 5, 0, 20, 15)],
    ),
    # No champion has three opponents that meet the minimum matchup count.
    "safe_first_picks": ("true", "place champion_idx", []),
    "effective_bans": (
        "champion_idx >= 3",
        "champion_idx ban_idx picks_with picks_without rate_with rate_without",
        [(3, 11, 20, 20, 0.75, 0.25), (4, 11, 20, 20, 0.75, 0.3)],
    ),
    "champion_pair_synergy": (
        "champion_a = 0 AND champion_b > 3",
        "champion_b teams wins expected_rate lift",
        [(4, 39, 20, 41 / 80, 20 / 39 / (41 / 80)), (9, 1, 0, 39 / 80, 0)],
    ),
    "frequent_team_cores": (
        "core_size = 5 OR core IN ('0-1-2-3', '6-7-8-9', '0-9')",
        "core teams wins",
        [
            ("0-1-2-3", 40, 20),
            ("0-1-2-3-4", 39, 20),
            ("5-6-7-8-9", 20, 5),
            ("6-7-8-9", 39, 19),
            ("6-7-8-9-10", 19, 14),
        ],
    ),
    "club_signature_picks": (
        "teamname = 'Foxes'",
        "place champion_idx picks excess_picks",
        [(1, 6, 19, 9.5), (2, 7, 19, 9.5), (3, 8, 19, 9.5)],
    ),
    "champion_mastery": (
        "champion_idx = 2",
        "experience picks wins",
        [(0, 20, 15), (20, 1, 0)],
    ),
    "publish_statistics": (
        "report IN ('counter_picks', 'effective_bans', 'weekly_champion_trends')",
        "report row_count",
        [("counter_picks", 3), ("effective_bans", 5), ("weekly_champion_trends", 30)],
    ),
    "matchup_uniqueness": (
        "true",
        "source games matchups team_matchups",
        [("all", 40, 2, 3), ("europe", 20, 1, 1), ("kr", 1, 1, 1), ("pro", 19, 1, 1)],
    ),
    "repeated_matchups": (
        "true",
        "team_key games blue_wins first_team_wins",
        [("0-1-2-3-4/5-6-7-8-9", 20, 15, 15), ("0-1-2-3-4/6-7-8-9-10", 19, 14, 5)],
    ),
    "cross_source_games": (
        "true",
        "gameid same_teams same_winner",
        [("L0", False, False)],
    ),
    "unknown_champion_names": (
        "true",
        "origin name picks games",
        [("ladder", "C1 ", 2, 1)],
    ),
    "suggest_aliases": ("true", "name champion edits", [("C1 ", "c1", 1)]),
    "infer_ladder_schemas": (
        "true",
        "column_no filled column_type",
        [
            (1, 2, "string"),
            (2, 2, "integer"),
            (3, 2, "float"),
            (4, 2, "boolean"),
            (5, 0, "empty"),
        ],
    ),
    "recommend_synergy_picks": (
        "true",
        "place champion_idx gain",
        [
            (1, 10, 10 / 16),
            (2, 9, 9 / 16),
            (3, 8, 8 / 16),
            (4, 7, 7 / 16),
            (5, 5, 5 / 16),
        ],
    ),
    "complete_team": (
        "true",
        "step champion_idx gain",
        [
            (1, 10, 2 * 10 / 32),
            (2, 9, 12 * 9 / 32),
            (3, 8, 21 * 8 / 32),
            (4, 7, 29 * 7 / 32),
        ],
    ),
    "recommend_swaps": (
        "true",
        "replaced_idx champion_idx gain",
        [(0, 11, 10 * 11 / 32)],
    ),
    "recommend_counter_picks": (
        "true",
        "place champion_idx meetings score",
        [
            (1, 4, 39, 30 / 59),
            (2, 0, 40, 0.5),
            (3, 1, 40, 0.5),
            (4, 3, 40, 0.5),
            (5, 5, 0, 0.5),
        ],
    ),
    "recommend_bans": (
        "request_id = 1",
        "place champion_idx threat",
        [(1, 10, 9), (2, 4, 1)],
    ),
    "personal_pick_suggestions": (
        "true",
        "champion_idx picks wins score",
        [(0, 20, 15, 16 / 22)],
    ),
    "request_filtered_stats": (
        "true",
        "place champion_idx games win_rate",
        [(idx + 1, idx, 20, 0.75) for idx in range(5)],
    ),
    "lineup_history": (
        "true",
        "request_id teams wins faced faced_wins",
        [(2, 39, 20, 19, 5)],
    ),
    "fill_open_positions": (
        "true",
        "position is_open champion_idx score",
        [
            ("bot", True, 3, 0.5),
            ("jng", True, 1, 30 / 59),
            ("mid", False, 2, None),
            ("sup", True, 4, 31 / 60),
            ("top", True, 10, 24 / 39),
        ],
    ),
    # Player 1 has picked champions 0 and 1, player 2 only 1, and player 3 has picked 2 and 0.
    "champions_to_learn": (
        "true",
        "player_id champion_idx score",
        [(1, 2, 20 / 21 / sqrt(2)), (2, 0, 0.5), (3, 1, 0.5 / 22)],
    ),
    "evaluate_models": (
        "model = 'synergy'",
        "examples accuracy mean_loss batch_loss blue_share",
        [
            (
                14,
                1300 / 14,
                (13 * LOSS + 1 + log(2)) / 14,
                (3 * LOSS + 1 + log(2)) / 4,
                13 / 14,
            )
        ],
    ),
    "compare_models_by_league": (
        "true",
        "both_right only_synergy only_neural both_wrong blue_wins",
        [(12, 1, 0, 1, 12)],
    ),
    "model_calibration": (
        "model = 'synergy'",
        "bin examples mean_probability blue_win_rate",
        [(5, 1, 0.5, 0), (7, 13, CHANCE, 12 / 13)],
    ),
    "model_auc": (
        "true",
        "model red_wins auc",
        [("neural", 2, 0.75), ("synergy", 2, 0.75)],
    ),
    "model_vs_observed_synergy": (
        "champion_b = 8",
        "champion_a teams observed_rate predicted_rate model_synergy",
        [(0, 13, 12 / 13, CHANCE, 0), (4, 13, 12 / 13, CHANCE, 1)],
    ),
    "model_drift_by_patch": (
        "model = 'synergy'",
        "patch games unscored_games accuracy edge",
        [("41.10", 20, 0, 75, 5), ("41.9", 20, 0, 25, -50)],
    ),
    "neural_side_swap": (
        "example_id IN (0, 12)",
        "example_id as_blue as_red side_decides",
        [(0, 0.817574, 0.622459, False), (12, 0.622459, 0.377541, True)],
    ),
    "draft_features": (
        "features = array(1F, 0.5F, 0F, 0F, 0F, 0F, 0F, 0F, 0F, 0F) AND example_id > 10",
        "example_id result_binary",
        [(11, 1), (13, 0)],
    ),
    "recommendation_backtest": (
        "true",
        "advice_rank picks wins",
        [(1, 75, 10), (4, 13, 12), (7, 13, 12), (10, 39, 36)],
    ),
}


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("season"), **season())


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_results(spark, season_dir, name):
    condition, columns, expected = EXPECTED_RESULTS[name]
    actual = collect_sorted_rows(
        all_jobs()[name](spark, season_dir).filter(condition), *columns.split()
    )
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_rolling_form_uses_28_day_window(spark, tmp_path):
    rows = [
        row
        for day in (0, 27, 28)
        for row in make_pro_game(
            f"g{day}", blue_wins=day == 0, played_at=FIRST_DAY + timedelta(day)
        )
    ]
    data_dir = awkward_tables.write(
        tmp_path, pro_picks=add_line_numbers(rows), ladder_picks=[]
    )
    rolling_stats_df = all_jobs()["rolling_champion_form"](spark, data_dir).filter(
        "champion_idx = 0"
    )
    actual = collect_sorted_rows(
        rolling_stats_df, "played_day", "picks_28d", "wins_28d", "pick_share_28d"
    )
    assert [row[1:] for row in actual] == [(1, 1, 0.1), (2, 1, 0.1), (2, 0, 0.1)]


@pytest.mark.parametrize(("meetings", "expected"), [(19, []), (20, [("top", 1, 0)])])
def test_safe_pick_requires_three_opponents_with_twenty_games_each(
    spark, tmp_path, meetings, expected
):
    rows = [
        row
        for opponent_idx, num_games in ((5, 20), (10, 20), (11, meetings))
        for n in range(num_games)
        for row in make_pro_game(
            f"{opponent_idx}/{n}",
            to_champion_names(0, 1, 2, 3, 4, opponent_idx, 6, 7, 8, 9),
            n < opponent_idx,
        )
    ]
    tables = season() | {"pro_picks": add_line_numbers(rows), "ladder_picks": []}
    result_df = all_jobs()["safe_first_picks"](
        spark, awkward_tables.write(tmp_path, **tables)
    )
    assert (
        collect_sorted_rows(result_df, "position", "place", "champion_idx") == expected
    )
