"""Team archetypes: k-means clustering of teams, each embedded as the mean of its 5 synergy vectors.

A team's embedding is linear in its champions, so finding its nearest centroid takes five lookups in
a champion-by-centroid table, and centroids can be computed from per-cluster champion counts. The
embeddings, which are 25 times the size of the teams, are never stored or shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, sort_array

from draftlake.conventions import TEAM_SIZE
from draftlake.models.arrays import chunks, from_matrix, to_matrix
from draftlake.models.champion_index import ChampionIndex
from draftlake.models.packed_games import Blocks, PackedGames, Terms, Totals
from draftlake.models.synergy import SynergyModel

MAX_ITERATIONS = 500
# Squared distances below this are floating-point error.
DISTANCE_TOLERANCE = 1e-18


@dataclass(frozen=True, eq=False)
class Archetypes:
    """K-means model. Teams are assigned to the nearest of `anchors`; `centres` are cluster means."""

    index: ChampionIndex
    vectors: np.ndarray
    anchors: np.ndarray
    centres: np.ndarray

    def points(self, teams: np.ndarray) -> np.ndarray:
        return sum(self.vectors[champions] for champions in teams.T) / TEAM_SIZE

    def nearest(self, teams: np.ndarray) -> np.ndarray:
        """Return the archetype of each sorted team."""
        return sum(self._pull[champions] for champions in teams.T).argmax(axis=1)

    def distances(self, teams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sorted team's archetype and squared distance to its centroid."""
        cluster_ids = self.nearest(teams).astype(np.int32)
        residuals = (
            self.points(teams[c]) - self.centres[cluster_ids[c]]
            for c in chunks(len(teams))
        )
        return cluster_ids, np.concatenate(
            [np.square(chunk).sum(axis=1) for chunk in residuals]
        )

    def placement(self, team_col: str) -> Column:
        """Return a struct column of a team's `archetype` and squared `distance` to its centroid."""

        @arrow_udf("archetype int, distance double")
        def assign_archetype(champions: pa.Array) -> pa.Array:
            cluster_ids, distance = self.distances(
                self.index.rows(to_matrix(champions))
            )
            return pa.StructArray.from_arrays(
                [cluster_ids, distance], ["archetype", "distance"]
            )

        return assign_archetype(sort_array(team_col))

    def anchored_at(self, centroids: np.ndarray) -> "Archetypes":
        return replace(self, anchors=centroids, centres=centroids)

    @cached_property
    def _pull(self) -> np.ndarray:
        return self.vectors @ self.anchors.T - np.square(self.anchors).sum(axis=1) / 2


def fit_archetypes(
    games: PackedGames,
    teams: DataFrame,
    model: SynergyModel,
    k: int = 8,
    tolerance: float = 0.01,
    seed: int = 0,
) -> tuple[Archetypes, DataFrame]:
    """Cluster the teams in `games` and return the archetypes with a summary table.

    `teams` holds the same teams in its `team` column, alongside their key columns. Iteration stops
    once the fraction of teams that would be reassigned is at most `tolerance`. An empty cluster is
    reinitialized at the team farthest from its centroid.
    """
    current = _init_kmeans_plus_plus(games, model, k, seed)
    previous = previous_totals = None
    for _ in range(MAX_ITERATIONS):
        totals = _count_members(games, current, previous)
        if not totals:
            return current, _describe_archetypes(
                games, current.centres[:0], np.zeros(0), np.zeros(0)
            )
        if previous and totals["moved"][0] <= tolerance * totals["teams"].sum():
            sizes = previous_totals["teams"]
            wins = previous_totals["wins"]
            fitted = replace(previous, centres=current.anchors)
            return fitted, _describe_archetypes(games, fitted.centres, sizes, wins)
        non_empty = totals["teams"] > 0
        champion_counts = totals["members"].reshape(len(non_empty), -1)[non_empty]
        means = (
            champion_counts
            @ current.vectors
            / champion_counts.sum(axis=1, keepdims=True)
        )
        reseeded = (
            _find_farthest_point(teams, current.anchored_at(means))
            if len(means) < k
            else means[:0]
        )
        has_same_clusters = non_empty.all() and not len(reseeded)
        previous = current if has_same_clusters else None
        previous_totals = totals
        current = current.anchored_at(np.vstack([means, reseeded]))
    raise RuntimeError(f"the archetypes did not settle in {MAX_ITERATIONS} passes")


def _init_kmeans_plus_plus(
    games: PackedGames, model: SynergyModel, k: int, seed: int
) -> Archetypes:
    """Sample initial centroids from all teams using k-means++ (Arthur and Vassilvitskii, 2007)."""
    vectors = model.weights[0]
    current = Archetypes(model.index, vectors, vectors[:0], vectors[:0])
    for salt in np.random.SeedSequence(seed).generate_state(k, np.uint64).tolist():
        team = _sample_team_by_distance(games, current, salt)
        if team is None:
            break
        current = current.anchored_at(
            np.vstack([current.anchors, current.points(team[None])])
        )
    return current


def _sample_team_by_distance(
    games: PackedGames, archetypes: Archetypes, salt: int
) -> np.ndarray | None:
    """Sample a team with probability proportional to its squared distance to the nearest centroid.

    Each team draws an exponential key with its weight as the rate, and the smallest key is
    selected. Returns None if every team coincides with a centroid.
    """

    def sample_per_block(blocks: Blocks) -> Iterator[dict]:
        for _, block in blocks:
            teams = np.sort(block.seats.reshape(-1, TEAM_SIZE), axis=1)
            weights = (
                archetypes.distances(teams)[1]
                if len(archetypes.anchors)
                else np.ones(len(teams))
            )
            exp_draws = -np.log(
                ((block.random_words(salt, 2).ravel() >> 12) + 0.5) / 2**52
            )
            if len(candidates := np.flatnonzero(weights > DISTANCE_TOLERANCE)):
                min_idx = candidates[
                    np.argmin(exp_draws[candidates] / weights[candidates])
                ]
                yield {
                    "time": [exp_draws[min_idx] / weights[min_idx]],
                    "team": [teams[min_idx].tolist()],
                }

    sampled = (
        games.map_blocks(sample_per_block, "time double, team array<bigint>")
        .sort("time")
        .first()
    )
    return np.array(sampled.team) if sampled else None


def _count_members(
    games: PackedGames, current: Archetypes, previous: Archetypes | None
) -> Totals:
    """Aggregate team, win and champion counts per archetype, and count reassigned teams."""
    num_clusters = len(current.anchors)
    num_champions = len(current.index)

    def count_per_block(blocks: Blocks, _: list) -> Terms:
        for _, block in blocks:
            teams = np.sort(block.seats.reshape(-1, TEAM_SIZE), axis=1)
            won = np.column_stack([block.labels, 1 - block.labels]).ravel()
            cluster_ids = current.nearest(teams)
            flat_idx = cluster_ids[:, None] * num_champions + teams
            yield "members", np.bincount(
                flat_idx.ravel(), minlength=num_clusters * num_champions
            )
            yield "teams", np.bincount(cluster_ids, minlength=num_clusters)
            yield "wins", np.bincount(cluster_ids, won, minlength=num_clusters)
            if previous:
                yield "moved", np.count_nonzero(cluster_ids != previous.nearest(teams))

    return games.add_up(count_per_block, [])


def _find_farthest_point(teams: DataFrame, archetypes: Archetypes) -> np.ndarray:
    """Return the point farthest from its centroid as one row, or no rows if all distances are zero."""
    distances_df = teams.select(
        "team", archetypes.placement("team")["distance"].alias("distance")
    )
    team, distance = distances_df.orderBy(desc("distance"), "team").first()
    point = archetypes.points(archetypes.index.rows(np.array([sorted(team)])))
    return point if distance > DISTANCE_TOLERANCE else point[:0]


def _describe_archetypes(
    games: PackedGames, centroids: np.ndarray, team_counts: np.ndarray, wins: np.ndarray
) -> DataFrame:
    columns = {
        "archetype": np.arange(len(centroids), dtype=np.int32),
        "centre": from_matrix(centroids),
        "teams": team_counts.astype(np.int64),
        "win_rate": wins / team_counts,
    }
    return games.spark.createDataFrame(pa.table(columns))
