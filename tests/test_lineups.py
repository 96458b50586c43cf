"""Check lineup counts against a brute-force comparison of every request with every team."""

import random
from itertools import combinations

import numpy as np
import pytest

from draftlake.functions.teams import encode_set
from draftlake.models.champion_index import ChampionIndex
from draftlake.operators import lineups
from draftlake.operators.request_history import compute_lineup_stats
from tests.support import collect_sorted_rows, settings, make_input_table

GAMES_SCHEMA = "gameid int, blue_champions array<bigint>, red_champions array<bigint>, result_binary int"


def reference_lineup_stats(request, games):
    teams = [(blue, red, won) for _, blue, red, won in games]
    teams += [(red, blue, 1 - won) for blue, red, won in teams]
    ally_games = [
        (opponents, won)
        for team, opponents, won in teams
        if set(request["allies"]) <= set(team)
    ]
    matchups = [
        won
        for opponents, won in ally_games
        if set(request["enemies"]) <= set(opponents)
    ]
    return (
        request["request_id"],
        len(ally_games),
        sum(won for _, won in ally_games),
        len(matchups),
        sum(matchups),
    )


@pytest.mark.parametrize(
    ("champions", "teams_per_share"), [(12, 500_000), (12, 2), (5_000, 70)]
)
def test_counts_match_brute_force_reference(
    spark, monkeypatch, champions, teams_per_share
):
    monkeypatch.setattr(lineups, "TEAMS_PER_SHARE", teams_per_share)
    rng = random.Random(champions)
    pool = rng.sample(range(champions), 9)
    games = [
        (game_id, rng.choices(pool[1:], k=5), rng.sample(pool[1:], 5), rng.randrange(2))
        for game_id in range(300)
    ]
    requests = [
        {
            "request_id": request_id,
            "allies": rng.sample(pool, rng.randint(2, 6)),
            "enemies": rng.sample(pool, rng.randint(0, 6)),
        }
        for request_id in range(400)
    ]
    actual = compute_lineup_stats(
        make_input_table(spark, "draft_requests", requests),
        spark.createDataFrame(games, GAMES_SCHEMA),
        ChampionIndex(np.arange(champions)),
    )
    assert collect_sorted_rows(actual) == [
        reference_lineup_stats(request, games) for request in requests
    ]


def test_counts_only_requested_lineups(spark):
    def encode_members(*members):
        return encode_set(f"array({', '.join(members)})", largest=200)

    ids = spark.range(4_900)
    opponents = encode_members("10 + id % 70", "100 + id div 70")
    teams = ids.selectExpr("*", "id game", "true won").withColumns(
        {"team": encode_members("1", "2", "3"), "opponents": opponents}
    )
    queries = (
        ids.filter("id % 2 = 0")
        .select(encode_members("1", "2"), opponents)
        .toDF("core", "rivals")
    )
    actual = lineups.count_lineups(queries, teams, 200)
    assert (
        collect_sorted_rows(actual, *lineups.COUNTS) == [(4_900, 4_900, 1, 1)] * 2_450
    )


@pytest.fixture
def team_copies(monkeypatch):
    """Record the number of team rows shuffled by each lineup count."""
    row_counts = []
    original_teams_by_pair = lineups._teams_by_pair

    def record_row_count(*args):
        row_counts.append((teams_df := original_teams_by_pair(*args)).count())
        return teams_df

    monkeypatch.setattr(lineups, "_teams_by_pair", record_row_count)
    return row_counts


def records(spark, requests, games, champions=12):
    input_dfs = make_input_table(
        spark, "draft_requests", requests
    ), spark.createDataFrame(games, GAMES_SCHEMA)
    return collect_sorted_rows(
        compute_lineup_stats(*input_dfs, ChampionIndex(np.arange(champions)))
    )


def test_team_is_shuffled_once_per_lead_champion_regardless_of_pair_count(
    spark, team_copies
):
    games = [
        (game_id, [0, 1, 2, 3, 4], [5, 6, 7, 8, 9], game_id % 2)
        for game_id in range(50)
    ]
    requests = [
        {"request_id": request_id, "allies": list(pair), "enemies": [9]}
        for request_id, pair in enumerate(combinations(range(5), 2))
    ]
    assert records(spark, requests, games) == [
        reference_lineup_stats(request, games) for request in requests
    ]
    assert team_copies == [4 * len(games)]


@pytest.mark.parametrize(("enemy_sets", "copies"), [(1, 30), (20, 40)])
def test_partitions_by_pair_when_replicating_queries_costs_more(
    spark, monkeypatch, team_copies, enemy_sets, copies
):
    monkeypatch.setattr(lineups, "TEAMS_PER_SHARE", 20)
    blue_teams = [[0, 1, 1, 1, 1], [0, 2, 2, 2, 2], [0, 1, 2, 2, 2]] * 10
    games = [
        (game_id, blue, [5, 6, 7, 8, 9], game_id % 2)
        for game_id, blue in enumerate(blue_teams)
    ]
    requests = [
        {
            "request_id": 2 * i + partner,
            "allies": [0, partner],
            "enemies": list(enemies),
        }
        for i, enemies in zip(range(enemy_sets), combinations(range(5, 12), 2))
        for partner in (1, 2)
    ]
    assert records(spark, requests, games) == [
        reference_lineup_stats(request, games) for request in requests
    ]
    assert team_copies == [copies]


def test_shard_size_scales_to_fill_partitions_and_is_capped(spark):
    small_df, large_df = (
        spark.createDataFrame([(count,)], "led bigint") for count in (10_000, 10**12)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 100}):
        assert lineups._compute_shard_size(small_df) == 100
        assert lineups._compute_shard_size(large_df) == lineups.TEAMS_PER_SHARE


def test_prefilter_false_positive_does_not_drop_matching_teams(spark):
    colliding_idx = 1 + 64 * lineups.SIEVE_WORDS
    games = [
        (1, [0, 1, colliding_idx, 2, 3], [5, 6, 7, 8, 9], 1),
        (2, [0, 1, 2, 3, 4], [5, 6, 7, 8, 9], 1),
    ]
    requests = [{"request_id": 1, "allies": [0, colliding_idx]}]
    assert records(spark, requests, games, champions=colliding_idx + 1) == [
        (1, 1, 1, 1, 1)
    ]


def test_handles_nulls_duplicates_unknown_champions_and_empty_inputs(spark):
    games = [(None, [0, 1, 1, 2, 3], [0, 1, 7, 8, 9], 1)] * 2
    requests = [
        {"request_id": 1},
        {"request_id": 2, "allies": [1, None, 1, 99]},
        {"request_id": 3, "allies": [1, None, 0, 1, 99], "enemies": [None, 9, 9, 99]},
        {"request_id": 4, "allies": [0, 1]},
        {"request_id": 5, "allies": [10, 11], "enemies": []},
    ] * 2
    assert records(spark, requests, games) == [
        (3, 4, 2, 2, 2),
        (4, 4, 2, 4, 2),
        (5, 0, 0, 0, 0),
    ]
    assert records(spark, requests, []) == [
        (request_id, 0, 0, 0, 0) for request_id in (3, 4, 5)
    ]
    assert records(spark, [], games) == []
