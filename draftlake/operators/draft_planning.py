"""Recommend picks based on a draft's overall win probability and its unfilled positions.

As in `advice`, lookup data bounded by the vocabulary size is shipped to the executors, so requests
are scored without a join.
"""

import math
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline, posexplode

from draftlake.conventions import POSITIONS, TEAM_SIZE
from draftlake.models.arrays import from_ragged, to_ragged
from draftlake.models.champion_index import ChampionIndex
from draftlake.models.neural import NeuralModel
from draftlake.operators.advice import (
    RECOMMENDATION_COLUMNS,
    PRIOR_MEETINGS,
    build_draft_states,
    build_absence_mask,
    get_partial_teams,
)
from draftlake.plans.sizing import collect_bounded

_POSITION_NAMES = sorted(POSITIONS)
# Large enough for efficient matrix multiplication, but small enough to fit in the CPU cache.
_DRAFTS_PER_CHUNK = 1_024
# Rank many requests per batch so that the candidates left after pruning still fill a matrix.
_PICKS_PER_RANKING = 16_384
# The default Arrow batch size, so a task's identical drafts share a batch without needing a sort.
_REQUESTS_PER_TASK = 10_000
# Allows for rounding error in the probability itself, which the logit bounds don't cover.
_PROBABILITY_TOLERANCE = 1e-12


def rank_next_picks(
    requests: DataFrame, model: NeuralModel, places: int = 5
) -> DataFrame:
    """Return each incomplete draft's `chance_now` and its top `places` picks by `chance_after`.

    Team slots are filled in list order, and open slots are padded with the mean champion embedding.
    Win probabilities are averaged over playing Blue and Red. Cheap bounds prune picks that can't
    reach the top `places`; the remaining candidates are scored and ranked in double precision.
    """
    index, embeddings = model.index, model.weights[0]
    # Deduplicate embeddings so identical ones tie exactly. The appended mean pads open slots.
    vectors, vector_ids = np.unique(embeddings, axis=0, return_inverse=True)
    vectors = np.vstack([vectors, embeddings.mean(axis=0)])
    scorer = model.with_weights([vectors, *model.weights[1:]])

    def encode_team(team: pa.Array) -> np.ndarray:
        codes, sizes = to_ragged(team)
        padded = np.full((len(sizes), TEAM_SIZE), len(vectors) - 1)
        padded[np.arange(TEAM_SIZE) < sizes[:, None]] = vector_ids[index.rows(codes)]
        return padded

    def rank_chunk(seats: np.ndarray, taken: pa.Array) -> pa.Array:
        as_blue, draft_ids = np.unique(seats, axis=0, return_inverse=True)
        as_red = np.roll(as_blue, TEAM_SIZE, axis=1)
        open_slot = (as_blue == len(vectors) - 1).argmax(axis=1)
        low, high = _win_probability_bounds(scorer, as_blue, as_red, open_slot)[
            :, :, vector_ids
        ]
        candidate_mask = _prune_candidates(
            low[draft_ids], high[draft_ids], build_absence_mask(taken, index), places
        )
        request_rows, champion_rows = np.nonzero(candidate_mask)
        score_mask = np.zeros((len(as_blue), len(vectors)), bool)
        score_mask[draft_ids[request_rows], vector_ids[champion_rows]] = score_mask[
            :, -1
        ] = True
        win_probs = _mean_win_probability(
            scorer.logits_by_pick(as_blue, open_slot, score_mask),
            scorer.logits_by_pick(as_red, open_slot + TEAM_SIZE, score_mask),
        )[draft_ids]
        probs_after = np.where(candidate_mask, win_probs[:, vector_ids], -1)
        top_indices = np.argsort(-probs_after, axis=1, kind="stable")[:, :places]
        probs_after = np.take_along_axis(probs_after, top_indices, axis=1)
        counts = (probs_after >= 0).sum(axis=1)
        columns = {
            "champion_idx": index.codes[top_indices[probs_after >= 0]],
            "chance_now": np.repeat(win_probs[:, -1], counts),
            "chance_after": probs_after[probs_after >= 0],
        }
        return from_ragged(pa.record_batch(columns).to_struct_array(), counts)

    @arrow_udf(
        "array<struct<champion_idx bigint, chance_now double, chance_after double>>"
    )
    def rank_picks_udf(
        allies: pa.Array, enemies: pa.Array, taken: pa.Array
    ) -> pa.Array:
        seats = np.hstack([encode_team(allies), encode_team(enemies)])
        sort_order = np.lexsort(seats.T)
        step = max(_PICKS_PER_RANKING // len(index), 1)
        chunks = [
            sort_order[start : start + step] for start in range(0, len(seats), step)
        ]
        rankings = pa.concat_arrays(
            [rank_chunk(seats[c], taken.take(c)) for c in chunks]
        )
        return rankings.take(np.argsort(sort_order))

    states = build_draft_states(requests, index, in_order=True).filter(
        (F.size("allies") < TEAM_SIZE) & (F.size("enemies") <= TEAM_SIZE)
    )
    # Size partitions by row count: a request is a few bytes but needs hundreds of forward passes.
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(requests.count() / _REQUESTS_PER_TASK), 2 * parallelism
    )
    return (
        # Co-locate identical drafts to reuse scores; `request_id` prevents skew from common drafts.
        states.repartitionByRange(num_partitions, "allies", "enemies", "request_id")
        .select("request_id", posexplode(rank_picks_udf("allies", "enemies", "taken")))
        .selectExpr("request_id", "pos + 1 AS place", "col.*")
        .select(*RECOMMENDATION_COLUMNS, "chance_now", "chance_after")
    )


def plan_positions(
    requests: DataFrame, position_rates: DataFrame, index: ChampionIndex
) -> DataFrame:
    """Assign allies to their most likely positions and recommend champions for the open ones.

    Returns five rows per partial team, with unfilled positions flagged by `is_open`. Allies are
    assigned the distinct positions that maximize the product of their add-one smoothed pick counts.
    Each open position gets the available champion with the highest smoothed win rate among those
    with that main position. Ties are broken by position name and by lowest champion index.
    """
    rates = collect_bounded(
        position_rates, len(index) * TEAM_SIZE, "the position table"
    )
    position_indices = np.array(
        [*map(_POSITION_NAMES.index, rates["position"].to_pylist())], int
    )
    cell_indices = index.rows(rates["champion_idx"].to_numpy()), position_indices
    picks, wins = (rates[name].to_numpy() for name in ("picks", "wins"))
    # Use Python integers: a product of four counts can overflow int64 and must compare exactly.
    weights = np.ones((len(index), TEAM_SIZE), object)
    weights[cell_indices] = (picks + 1).astype(object)
    scores = np.full((len(index), TEAM_SIZE), -1.0)
    smoothed_win_rates = (wins + PRIOR_MEETINGS / 2) / (picks + PRIOR_MEETINGS)
    scores[cell_indices] = np.where(rates["is_main"].to_numpy(), smoothed_win_rates, -1)

    def plan_chunk(allies: pa.Array, taken: pa.Array) -> pa.Array:
        codes, sizes = to_ragged(allies)
        lineups = _assign_positions(index.rows(codes), sizes, weights)
        candidate_scores = np.where(
            build_absence_mask(taken, index)[:, :, None], scores, -1
        )
        is_open = (lineups < 0).ravel()
        best_score = candidate_scores.max(axis=1).ravel()
        champion_rows = np.where(
            is_open, candidate_scores.argmax(axis=1).ravel(), lineups.ravel()
        )
        fields = {
            "position": _POSITION_NAMES * len(sizes),
            "is_open": is_open,
            "champion_idx": pa.array(
                index.codes[champion_rows], mask=is_open & (best_score < 0)
            ),
            "score": pa.array(best_score, mask=~is_open | (best_score < 0)),
        }
        return from_ragged(
            pa.record_batch(fields).to_struct_array(), [TEAM_SIZE] * len(sizes)
        )

    @arrow_udf(
        "array<struct<position string, is_open boolean, champion_idx long, score double>>"
    )
    def plan_udf(allies: pa.Array, taken: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [plan_chunk(allies[c], taken[c]) for c in index.chunks(len(allies))]
        )

    return get_partial_teams(requests, index).select(
        "request_id", inline(plan_udf("allies", "taken"))
    )


def _mean_win_probability(
    logits_as_blue: np.ndarray, logits_as_red: np.ndarray
) -> np.ndarray:
    """Average a team's win probability over both sides, given the Blue-win logits for each."""
    return 0.5 + (np.tanh(logits_as_blue / 2) - np.tanh(logits_as_red / 2)) / 4


def _win_probability_bounds(
    scorer: NeuralModel, as_blue: np.ndarray, as_red: np.ndarray, open_slot: np.ndarray
) -> np.ndarray:
    """Return lower and upper win probability bounds per draft and embedding in its open slot."""
    step = max(_DRAFTS_PER_CHUNK // len(scorer.weights[0]), 1)
    bounds = []
    for start in range(0, len(open_slot), step):
        chunk = slice(start, start + step)
        blue_low, blue_high = scorer.bounds_by_pick(as_blue[chunk], open_slot[chunk])
        red_low, red_high = scorer.bounds_by_pick(
            as_red[chunk], open_slot[chunk] + TEAM_SIZE
        )
        bounds.append(
            [
                _mean_win_probability(blue_low, red_high),
                _mean_win_probability(blue_high, red_low),
            ]
        )
    return np.concatenate(bounds, axis=1)


def _prune_candidates(
    low: np.ndarray, high: np.ndarray, available: np.ndarray, places: int
) -> np.ndarray:
    """Return a mask of each request's available picks that could still rank in the top `places`."""
    top_lower_bounds = np.sort(np.where(available, low, -1), axis=1)[:, ::-1][
        :, :places
    ]
    pruned = high + _PROBABILITY_TOLERANCE < top_lower_bounds.min(
        axis=1, keepdims=True, initial=1
    )
    return available & ~pruned


def _assign_positions(
    members: np.ndarray, sizes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the member assigned to each position per team, or -1 for an open position.

    `members` is a flat array of consecutive teams, whose lengths are given by `sizes`.
    """
    lineups = np.full((len(sizes), TEAM_SIZE), -1)
    for size in np.unique(sizes).tolist():
        teams = members[np.repeat(sizes, sizes) == size].reshape(-1, size)
        assignments = np.array(list(permutations(range(TEAM_SIZE), size)))
        best_indices = (
            weights[teams[:, None, :], assignments].prod(axis=2).argmax(axis=1)
        )
        lineups[np.flatnonzero(sizes == size)[:, None], assignments[best_indices]] = (
            teams
        )
    return lineups
