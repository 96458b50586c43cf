"""Player history analytics. Histories are pre-aggregated by champion or day to bound their size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from draftlake.models.arrays import from_ragged, to_ragged
from draftlake.models.champion_index import ChampionIndex
from draftlake.operators.champion_stats import pick_and_win_aggregates, win_rate
from draftlake.operators.games import explode_picks
from draftlake.plans.sizing import collect_bounded
from draftlake.plans.workspace import materialize


def aggregate_daily_player_stats(games: DataFrame) -> DataFrame:
    """Aggregate picks and wins by player, champion and `day`, for picks that have all three."""
    return (
        explode_picks(games)
        .dropna(subset=["player_id", "played_day"])
        .groupBy("player_id", "champion_idx", col("played_day").alias("day"))
        .agg(*pick_and_win_aggregates())
    )


def compute_learning_curves(
    games: DataFrame, thresholds: Sequence[int] = (1, 5, 20, 100)
) -> DataFrame:
    """Compute each champion's win rate, bucketed by the player's picks of it on earlier days.

    `experience` is the highest of the `thresholds` that the player had reached, or 0.
    """
    running_window = Window.partitionBy("player_id", "champion_idx").orderBy("day")
    thresholds_met = [
        when(col("earlier") >= threshold, threshold) for threshold in thresholds
    ]
    return (
        aggregate_daily_player_stats(games)
        .withColumn("earlier", F.sum("picks").over(running_window) - col("picks"))
        .groupBy("champion_idx", greatest(lit(0), *thresholds_met).alias("experience"))
        .agg(F.sum("picks").alias("picks"), F.sum("wins").alias("wins"))
        .select("*", win_rate())
    )


def recommend_unplayed_champions(
    games: DataFrame, index: ChampionIndex, top_n: int = 3
) -> DataFrame:
    """Recommend unplayed champions to each player using item-based collaborative filtering.

    Champions are compared by the cosine similarity of their player sets. A candidate's `score`
    is its mean similarity to the player's champions, weighted by pick count.
    """
    pools = materialize(
        explode_picks(games)
        .dropna(subset="player_id")
        .groupBy("player_id", "champion_idx")
        .count()
        .groupBy("player_id")
        .agg(collect_list(struct("champion_idx", "count")).alias("pool"))
        .selectExpr(
            "player_id", "pool.champion_idx AS champions", "pool.count AS picks"
        )
    )
    cooccurrence = _compute_cooccurrence_matrix(pools, index)
    player_counts = np.maximum(cooccurrence.diagonal(), 1)
    similarity = cooccurrence / np.sqrt(np.outer(player_counts, player_counts))

    def recommend_chunk(champions: pa.Array, picks: pa.Array) -> pa.Array:
        pick_counts = _build_pool_matrix(champions, to_ragged(picks)[0], index)
        scores = (
            pick_counts
            @ similarity
            / pick_counts.sum(axis=1, keepdims=True)
            * (pick_counts == 0)
        )
        sort_keys = np.where(scores > 0, -scores.round(9), 1)
        top_indices = np.argsort(sort_keys, axis=1, kind="stable")[:, :top_n]
        scores = np.take_along_axis(scores, top_indices, axis=1)
        columns = {
            "champion_idx": index.codes[top_indices[scores > 0]],
            "score": scores[scores > 0],
        }
        return from_ragged(
            pa.record_batch(columns).to_struct_array(), (scores > 0).sum(axis=1)
        )

    @arrow_udf("array<struct<champion_idx bigint, score double>>")
    def recommend_udf(champions: pa.Array, picks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                recommend_chunk(champions[chunk], picks[chunk])
                for chunk in index.chunks(len(picks))
            ]
        )

    recommendations = pools.select(
        "player_id", posexplode(recommend_udf("champions", "picks"))
    )
    return recommendations.selectExpr("player_id", "pos + 1 AS place", "col.*")


def _compute_cooccurrence_matrix(pools: DataFrame, index: ChampionIndex) -> np.ndarray:
    """Count pools containing each champion pair. Tasks multiply matrices to avoid an explode."""
    cooccurrence = np.zeros(index.pair_shape)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(index.pair_shape)
        for batch in batches:
            for chunk in index.chunks(len(batch)):
                membership = _build_pool_matrix(batch["champions"][chunk], 1, index)
                counts += membership.T @ membership
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "pools": counts.flat[cells]})

    partial_counts = pools.select("champions").mapInArrow(
        count_partition, "cell bigint, pools double"
    )
    totals = collect_bounded(
        partial_counts.groupBy("cell").sum("pools"),
        cooccurrence.size,
        "the pair counts",
    )
    cooccurrence.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return cooccurrence


def _build_pool_matrix(
    champions: pa.Array, values: np.ndarray | int, index: ChampionIndex
) -> np.ndarray:
    codes, sizes = to_ragged(champions)
    matrix = np.zeros((len(sizes), len(index)))
    matrix[np.repeat(np.arange(len(sizes)), sizes), index.rows(codes)] = values
    return matrix
