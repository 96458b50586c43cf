"""Check win probabilities against brute-force double-precision scoring on synthetic requests."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from draftlake.models.champion_index import ChampionIndex
from draftlake.models.neural import NeuralModel
from draftlake.operators.draft_planning import (
    _win_probability_bounds,
    _prune_candidates,
    rank_next_picks,
)
from tests import plain_models
from tests.support import collect_sorted_rows, make_input_table

NUM_CHAMPIONS = 60
MODEL = NeuralModel.random(ChampionIndex(np.arange(NUM_CHAMPIONS)), seed=0)
EDGE_CASE_REQUESTS = [
    {"request_id": 1},
    {
        "request_id": 2,
        "allies": [],
        "enemies": [],
        "bans": list(range(3, NUM_CHAMPIONS)),
    },
    {
        "request_id": 3,
        "allies": [7, None, 7, 999, 2],
        "enemies": [None, 4],
        "bans": [None],
    },
    {
        "request_id": 4,
        "allies": [2, 7],
        "enemies": [4],
        "bans": list(range(NUM_CHAMPIONS)),
    },
    {"request_id": 5, "allies": [1, 2, 3, 4], "enemies": [5, 6, 7, 8, 9]},
    {"request_id": 6, "allies": [1, 2, 3, 4, 5]},
    {"request_id": 7, "enemies": [1, 2, 3, 4, 5, 6]},
]


def reference_recommendations(model, requests):
    embeddings, *layers = model.weights
    weights = [np.vstack([embeddings, embeddings.mean(axis=0)]), *layers]
    rows = []

    def predict_win_prob(*teams):
        ally_slots, enemy_slots = (team + [-1] * (5 - len(team)) for team in teams)
        drafts = np.array([ally_slots + enemy_slots, enemy_slots + ally_slots])
        logits, _ = plain_models.neural_forward_backward(weights, drafts, np.zeros(2))
        return np.mean(plain_models.sigmoid(logits * [1, -1]))

    for request in requests:
        allies, enemies, bans = (
            [
                idx
                for idx in dict.fromkeys(request.get(name, ()))
                if idx in range(NUM_CHAMPIONS)
            ]
            for name in ("allies", "enemies", "bans")
        )
        if len(allies) < 5 and len(enemies) <= 5:
            candidates = set(range(NUM_CHAMPIONS)) - {*allies, *enemies, *bans}
            ranked = sorted(
                (-predict_win_prob([*allies, idx], enemies), idx) for idx in candidates
            )
            for rank, (negated_prob, idx) in enumerate(ranked[:5], 1):
                rows.append(
                    (
                        request["request_id"],
                        rank,
                        idx,
                        predict_win_prob(allies, enemies),
                        -negated_prob,
                    )
                )
    return [pytest.approx(row, rel=0, abs=1e-13) for row in rows]


@pytest.mark.parametrize("hidden", [(), (8,), (256, 128, 64)])
@pytest.mark.parametrize("scale", [1e-3, 1, 1e3])
def test_all_logits_are_within_bounds(hidden, scale):
    rng = np.random.default_rng(0)
    shapes = [
        array.shape
        for array in NeuralModel.random(MODEL.index, 0, hidden=hidden).weights
    ]
    model = MODEL.with_weights(rng.normal(0, scale, shape) for shape in shapes)
    drafts = rng.integers(0, NUM_CHAMPIONS, (50, 10))
    open_slots = rng.integers(0, 10, 50)
    logits = model.logits_by_pick(
        drafts, open_slots, np.ones((50, NUM_CHAMPIONS), bool)
    )
    lower, upper = model.bounds_by_pick(drafts, open_slots)
    assert (lower <= logits).all() and (logits <= upper).all()


def test_pruning_leaves_few_candidates_for_double_precision_scoring():
    drafts = np.random.default_rng(0).integers(0, NUM_CHAMPIONS, (50, 10))
    lower, upper = _win_probability_bounds(
        MODEL, drafts, np.roll(drafts, 5, axis=1), np.full(50, 2)
    )
    candidate_counts = _prune_candidates(
        lower, upper, np.ones(lower.shape, bool), 5
    ).sum(axis=1)
    assert candidate_counts.min() >= 5 and candidate_counts.mean() < NUM_CHAMPIONS / 4


@pytest.mark.parametrize("spread", [1, 1e-8, 0])
def test_edge_case_rankings_match_reference_even_with_near_ties(spark, spread):
    embeddings, *layers = MODEL.weights
    model = MODEL.with_weights([embeddings[0] + spread * embeddings, *layers])
    actual = rank_next_picks(
        make_input_table(spark, "draft_requests", EDGE_CASE_REQUESTS * 2), model
    )
    assert collect_sorted_rows(actual) == reference_recommendations(
        model, EDGE_CASE_REQUESTS
    )


def test_empty_input_returns_no_recommendations(spark):
    assert (
        collect_sorted_rows(
            rank_next_picks(make_input_table(spark, "draft_requests", []), MODEL)
        )
        == []
    )


def test_identical_drafts_reuse_scores_and_apply_bans_per_request(spark):
    scored_count = spark.sparkContext.accumulator(0)

    class CountingModel(NeuralModel):
        def bounds_by_pick(self, drafts, open_slots):
            scored_count.add(len(drafts))
            return super().bounds_by_pick(drafts, open_slots)

    requests = [
        {
            "request_id": i,
            "allies": [[1, 2], [2, 1]][i % 2],
            "bans": list(range(i % 50)),
        }
        for i in range(200)
    ]
    model = CountingModel(MODEL.index, MODEL.weights)
    actual = rank_next_picks(
        make_input_table(spark, "draft_requests", requests), model
    ).collect()
    assert sorted(map(tuple, actual)) == reference_recommendations(MODEL, requests)
    assert 0 < scored_count.value < 40


def test_skewed_draft_is_spread_over_partitions_scaled_to_request_count(
    spark, monkeypatch
):
    monkeypatch.setattr("draftlake.operators.draft_planning._REQUESTS_PER_TASK", 50)
    requests = [{"request_id": i, "allies": [1]} for i in range(1_000)]
    actual = rank_next_picks(
        make_input_table(spark, "draft_requests", requests), MODEL, places=1
    )
    partition_sizes = collect_sorted_rows(
        actual.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 20 and max(partition_sizes) < (100,)
