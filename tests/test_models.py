"""Tests for the model computations that run within a Spark task."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from draftlake.errors import DataQualityError, TableTooLargeError
from draftlake.models.base import Games
from draftlake.models.champion_index import ChampionIndex
from draftlake.models.neural import NeuralModel
from draftlake.models.synergy import SynergyModel
from draftlake.plans.sizing import MEMORY_BUDGET_SETTING
from tests import support

INDEX = ChampionIndex(np.arange(12))
TEAMS = st.lists(st.integers(0, len(INDEX) - 1), min_size=5, max_size=5)


def random_games(count):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, count, np.uint64)
    return Games(keys, rng.integers(0, 11, (count, 10)), rng.integers(0, 2, count))


def test_synergy_score_counts_each_pair_twice():
    embeddings = np.array([(idx / 10, 0.1) for idx in range(12)])
    scores = SynergyModel(INDEX, (embeddings,)).scores(np.arange(10).reshape(2, 5))
    assert scores == pytest.approx([0.9, 9.9])


@pytest.mark.parametrize("kind", [SynergyModel])
@settings(database=None, deadline=None)
@given(blue=TEAMS, red=TEAMS)
def test_swapping_teams_negates_the_logit_exactly(kind, blue, red):
    drafts = np.array([blue + red, red[::-1] + sorted(blue), blue + blue[::-1]])
    original, swapped, mirrored = kind.random(INDEX, seed=1).logits(drafts)
    assert swapped == -original and mirrored == 0


@pytest.mark.parametrize(
    "model",
    [
        SynergyModel.random(INDEX, 0, dims=3),
        NeuralModel.random(INDEX, 0, dims=2, hidden=(7, 5), dropout=0.0),
        NeuralModel.random(INDEX, 0, dims=2, hidden=(7, 6), dropout=0.4),
        NeuralModel.random(INDEX, 0, dims=2, hidden=()),
    ],
)
@pytest.mark.parametrize("count", [1, 40, 300])
def test_gradients_match_finite_differences(model, count):
    games = random_games(count)
    rng = np.random.default_rng(1)
    weights = [rng.normal(0, 0.3, array.shape) for array in model.weights]
    _, gradient = model.with_weights(weights).gradient(games, salt=5)

    def compute_perturbed_loss(i, idx, delta):
        perturbed = [array.copy() for array in weights]
        perturbed[i][idx] += delta
        return games.losses(
            model.with_weights(perturbed).gradient(games, salt=5)[0]
        ).sum()

    for i, array in enumerate(weights):
        for idx in np.ndindex(array.shape):
            expected = (
                compute_perturbed_loss(i, idx, 1e-6)
                - compute_perturbed_loss(i, idx, -1e-6)
            ) / 2e-6
            assert gradient[i][idx] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("champions", [256, 257])
def test_gradient_uses_radix_sortable_keys_without_champion_collisions(
    champions, monkeypatch
):
    model = NeuralModel.random(
        ChampionIndex(np.arange(champions)), 0, dims=1, hidden=()
    )
    drafts = np.arange(300 * 10).reshape(300, 10) % champions
    games = Games(np.arange(300, dtype=np.uint64), drafts, np.arange(300) % 2)
    original_argsort, key_bytes = np.argsort, []

    def argsort_spy(keys, **kwargs):
        key_bytes.append(keys.itemsize)
        return original_argsort(keys, **kwargs)

    monkeypatch.setattr(np, "argsort", argsort_spy)
    logits, (embedding_grads, *_) = model.gradient(games, salt=0)
    slot_grads = games.errors(logits)[:, None] * model.weights[1]
    assert embedding_grads[:, 0] == pytest.approx(
        np.bincount(drafts.ravel(), slot_grads.ravel())
    )
    assert all(size <= 2 for size in key_bytes)


def test_dropout_is_unbiased_and_independent_of_batch_composition():
    weights = (
        np.ones((12, 1)),
        np.ones((200, 10)),
        np.zeros(200),
        np.ones((1, 200)),
        np.zeros(1),
    )
    model = NeuralModel(INDEX, weights, dropout=0.7)
    games = random_games(2_000)
    dropout_logits = model.gradient(games, salt=1)[0]
    assert dropout_logits.mean() == pytest.approx(
        model.logits(games.seats).mean(), rel=0.01
    )
    assert dropout_logits.std() == pytest.approx(
        10 / 0.3 * np.sqrt(200 * 0.3 * 0.7), rel=0.1
    )
    assert model.gradient(games[np.array([7])], salt=1)[0] == pytest.approx(
        dropout_logits[7]
    )
    assert (
        abs(np.corrcoef(dropout_logits, model.gradient(games, salt=2)[0])[0, 1]) < 0.1
    )


def test_models_round_trip_through_tables(spark):
    drafts = random_games(20).seats
    synergy = SynergyModel.random(INDEX, 0)
    neural = NeuralModel.random(INDEX, 0, 4, (5_000, 3))
    restored = SynergyModel.from_table(*synergy.tables(spark).values())
    assert (restored.logits(drafts) == synergy.logits(drafts)).all()
    restored = NeuralModel.from_tables(
        *[t.repartition(3) for t in neural.tables(spark).values()]
    )
    assert (restored.logits(drafts) == neural.logits(drafts)).all()


def test_exceeding_memory_budget_raises_instead_of_truncating(spark):
    with support.settings(spark, {MEMORY_BUDGET_SETTING: 800}):
        index = ChampionIndex.of(spark.range(100).toDF("champion_idx"))
        with pytest.raises(TableTooLargeError):
            ChampionIndex.of(spark.range(101).toDF("champion_idx"))
    with pytest.raises(TableTooLargeError):
        SynergyModel.random(index, 0).logits(random_games(1).seats)


@pytest.mark.parametrize("codes", [[3, 4, 5], [3, 5, 9]])
@pytest.mark.parametrize("unknown", [2, 6, 10])
def test_unknown_champion_raises_instead_of_matching_adjacent_code(codes, unknown):
    index = ChampionIndex(np.array(codes))
    assert list(index.rows(np.array(codes[::-1]))) == [2, 1, 0]
    with pytest.raises(DataQualityError, match=str(unknown)):
        index.rows(np.array([[3, unknown]]))
