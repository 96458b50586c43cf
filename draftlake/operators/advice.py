"""Pick and ban suggestions for drafts in progress.

Every kind of advice adds up a few rows of a champion-by-champion matrix and keeps the best
columns. The matrix, whose size `ChampionIndex` bounds, travels to the requests, so they are
answered where they lie and never multiplied by the number of candidates.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    size,
)

from draftlake.conventions import TEAM_SIZE
from draftlake.functions.teams import as_set
from draftlake.models.arrays import from_ragged, to_ragged
from draftlake.models.champion_index import ChampionIndex
from draftlake.models.synergy import SynergyModel
from draftlake.plans.copies import deduplicate
from draftlake.plans.ranking import top_per_group
from draftlake.plans.sizing import collect_bounded

DRAFT_LIST_COLUMNS = ("allies", "enemies", "bans")
RECOMMENDATION_COLUMNS = ("request_id", "place", "champion_idx")
# Imagined meetings, half of them won, that hold a thin record near even.
PRIOR_MEETINGS = 20


def build_draft_states(
    requests: DataFrame, index: ChampionIndex, *keep: str, in_order: bool = False
) -> DataFrame:
    """Each request once, with `allies`, `enemies` and all `taken` champions as sorted sets.

    Null lists count as empty, and null or unknown elements are ignored. With `in_order`, the two
    teams keep the order of their lists instead. Works on streams too.
    """

    def known(name: str) -> Column:
        return expr(
            f"filter(coalesce({name}, array()), idx -> {index.contains_sql('idx')})"
        )

    once = deduplicate(
        requests.select("request_id", *keep, *DRAFT_LIST_COLUMNS), ["request_id"]
    )
    tidy = array_distinct if in_order else as_set
    return once.withColumns(
        {name: tidy(known(name)) for name in DRAFT_LIST_COLUMNS}
    ).select(
        "request_id",
        *keep,
        "allies",
        "enemies",
        as_set(concat(*DRAFT_LIST_COLUMNS)).alias("taken"),
    )


def synergy_picks(
    requests: DataFrame, model: SynergyModel, places: int = 5
) -> DataFrame:
    """For each partial team, the available champions that would raise its score most."""
    best = _rank_by_synergy(
        get_partial_teams(requests, model.index), model, "allies", lit(places)
    )
    return best.select(*RECOMMENDATION_COLUMNS, "gain")


def complete_teams(requests: DataFrame, model: SynergyModel) -> DataFrame:
    """Fill each partial team to five, each time with the champion that raises its score most."""
    states = get_partial_teams(requests, model.index)
    open_slots = TEAM_SIZE - size("allies")
    added = _rank_by_synergy(
        states, model, "allies", open_slots, chosen_join_members=True
    )
    return added.select(*RECOMMENDATION_COLUMNS, "gain").withColumnRenamed(
        "place", "step"
    )


def best_swaps(requests: DataFrame, model: SynergyModel) -> DataFrame:
    """For each full team, the one swap of a pick for an available champion that gains most.

    A request that no swap improves gets no row. Ties go to replacing the lower index.
    """
    without_one = (
        build_draft_states(requests, model.index)
        .filter(size("allies") == TEAM_SIZE)
        .withColumn("replaced_idx", explode("allies"))
        .withColumn("kept", expr("array_remove(allies, replaced_idx)"))
        .withColumn("loss", model.score("allies") - model.score("kept"))
    )
    gain = F.round(col("gain") - col("loss"), 9).alias("gain")
    swaps = _rank_by_synergy(without_one, model, "kept", lit(1))
    swaps = swaps.select("request_id", "replaced_idx", "champion_idx", gain)
    best = top_per_group(swaps, ["request_id"], [desc("gain"), "replaced_idx"], 1)
    return best.filter(col("gain") > 0).drop("place")


def recommend_counters(
    requests: DataFrame, head_to_head: DataFrame, index: ChampionIndex, places: int = 5
) -> DataFrame:
    """For each team with a slot left, the available champions that do best against its enemies."""

    def score(meetings, wins):
        return (wins + PRIOR_MEETINGS / 2) / (meetings + PRIOR_MEETINGS)

    states = build_draft_states(requests, index)
    states = states.filter((size("enemies") > 0) & (size("allies") < TEAM_SIZE))
    best = _rank_candidates(
        states,
        index,
        "enemies",
        _build_head_to_head_matrices(head_to_head, index),
        score,
        lit(places),
    )
    return best.select(
        *RECOMMENDATION_COLUMNS,
        "meetings",
        "wins",
        score(best.meetings, best.wins).alias("score"),
    )


def bans_for_allies(
    requests: DataFrame, head_to_head: DataFrame, index: ChampionIndex, places: int = 5
) -> DataFrame:
    """For each team, the available champions with the most net wins against its champions."""

    def threat(meetings, wins):
        return 2 * wins - meetings

    states = build_draft_states(requests, index).filter(size("allies") > 0)
    return (
        _rank_candidates(
            states,
            index,
            "allies",
            _build_head_to_head_matrices(head_to_head, index),
            threat,
            lit(places),
        )
        .withColumn("threat", threat(col("meetings"), col("wins")))
        .filter(col("threat") > 0)
        .select(*RECOMMENDATION_COLUMNS, "meetings", "threat")
    )


def get_partial_teams(requests: DataFrame, index: ChampionIndex) -> DataFrame:
    """The `draft_states` of the requests that have an ally and a slot left."""
    return build_draft_states(requests, index).filter(
        size("allies").isin(*range(1, TEAM_SIZE))
    )


def _build_head_to_head_matrices(
    head_to_head: DataFrame, index: ChampionIndex
) -> dict[str, np.ndarray]:
    """Meetings and wins, with a row per opponent and a column per candidate."""
    pairs = collect_bounded(
        head_to_head, math.prod(index.pair_shape), "the head-to-head table"
    )
    cells = tuple(
        index.rows(pairs[name].to_numpy()) for name in ("opponent_idx", "champion_idx")
    )
    matrices = {
        name: np.zeros(index.pair_shape, np.int64) for name in ("meetings", "wins")
    }
    for name, matrix in matrices.items():
        matrix[cells] = pairs[name].to_numpy()
    return matrices


def _rank_by_synergy(
    states: DataFrame,
    model: SynergyModel,
    members: str,
    places: Column,
    chosen_join_members: bool = False,
) -> DataFrame:
    matrices = {"gain": model.pair_values}
    return _rank_candidates(
        states, model.index, members, matrices, lambda x: x, places, chosen_join_members
    )


def _rank_candidates(
    states: DataFrame,
    index: ChampionIndex,
    members: str,
    matrices: dict[str, np.ndarray],
    rank_by: Callable[..., np.ndarray],
    places: Column,
    chosen_join_members: bool = False,
) -> DataFrame:
    """A row for each of a state's best `places` candidates, with its total from every matrix.

    A candidate's totals add up its entries in the rows of the `members`, and `rank_by` turns the
    totals into the value to maximise. Ties go to the lower index.
    """
    names = ["champion_idx", *matrices]
    types = [
        "bigint",
        *["double" if m.dtype.kind == "f" else "bigint" for m in matrices.values()],
    ]
    fields = ", ".join(f"{name} {kind}" for name, kind in zip(names, types))

    def choose(held: pa.Array, taken: pa.Array, wanted: pa.Array) -> pa.Array:
        totals = _sum_rows(list(matrices.values()), held, index)
        available = build_absence_mask(taken, index)
        counts = np.minimum(wanted.to_numpy(), available.sum(axis=1))
        requests = np.arange(len(counts))
        answers = []
        for _ in range(counts.max(initial=1)):
            best = np.where(available, rank_by(*totals), -np.inf).argmax(axis=1)
            answers.append(
                [index.codes[best], *[total[requests, best] for total in totals]]
            )
            available[requests, best] = False
            if chosen_join_members:
                totals = [
                    total + matrix[best]
                    for total, matrix in zip(totals, matrices.values())
                ]
        is_real = np.arange(len(answers)) < counts[:, None]
        columns = [np.column_stack(by_place)[is_real] for by_place in zip(*answers)]
        return from_ragged(pa.StructArray.from_arrays(columns, names), counts)

    @arrow_udf(f"array<struct<{fields}>>")
    def best_candidates(held: pa.Array, taken: pa.Array, wanted: pa.Array) -> pa.Array:
        parts = index.chunks(len(held))
        return pa.concat_arrays([choose(held[p], taken[p], wanted[p]) for p in parts])

    listed = states.select("*", posexplode(best_candidates(members, "taken", places)))
    return listed.selectExpr(*states.columns, "pos + 1 AS place", "col.*")


def _sum_rows(
    matrices: Sequence[np.ndarray], sets: pa.Array, index: ChampionIndex
) -> list[np.ndarray]:
    """For each matrix, the sum of the rows of each set's champions."""
    codes, sizes = to_ragged(sets)
    rows = index.rows(codes)
    starts = np.cumsum(sizes) - sizes
    totals = [np.zeros((len(sizes), len(index)), matrix.dtype) for matrix in matrices]
    for place in range(sizes.max(initial=0)):
        longer = np.flatnonzero(sizes > place)
        for total, matrix in zip(totals, matrices):
            total[longer] += matrix[rows[starts[longer] + place]]
    return totals


def build_absence_mask(sets: pa.Array, index: ChampionIndex) -> np.ndarray:
    """For each set, which champions it lacks."""
    codes, sizes = to_ragged(sets)
    lacking = np.ones((len(sizes), len(index)), bool)
    lacking[np.repeat(np.arange(len(sizes)), sizes), index.rows(codes)] = False
    return lacking
