"""The synergy model: a team's score is the sum of pairwise dot products of its embeddings.

Pair scores are precomputed in a champion-by-champion matrix, so scoring a team takes ten
lookups regardless of the embedding dimension.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from draftlake.conventions import TEAM_SIZE
from draftlake.models.arrays import from_matrix, to_matrix
from draftlake.models.base import Games, WinModel
from draftlake.models.champion_index import ChampionIndex, read_vectors

# Small enough to keep initial predictions near 50%, which large-batch training requires.
INIT_SCALE = 0.01


@dataclass(frozen=True, eq=False)
class SynergyModel(WinModel):
    """Predicts the logit as Blue's score minus Red's. The embeddings are the only weights."""

    @classmethod
    def random(cls, index: ChampionIndex, seed: int, dims: int = 125) -> "SynergyModel":
        return cls(
            index,
            (np.random.default_rng(seed).normal(0, INIT_SCALE, (len(index), dims)),),
        )

    @classmethod
    def from_table(cls, embeddings: DataFrame) -> "SynergyModel":
        index, matrix = read_vectors(embeddings, "synergy_vec")
        return cls(index, (matrix,))

    def extended_to(self, index: ChampionIndex) -> "SynergyModel":
        """Return a model for a larger vocabulary, giving new champions the mean embedding."""
        embeddings = np.tile(self.weights[0].mean(axis=0), (len(index), 1))
        embeddings[index.rows(self.index.codes)] = self.weights[0]
        return SynergyModel(index, (embeddings,))

    @cached_property
    def pair_values(self) -> np.ndarray:
        """The score of each teammate pair: twice their dot product, to count both orderings."""
        embeddings = self.weights[0]
        # Unlike BLAS, einsum sums every entry in the same order, so equal embeddings tie exactly.
        return 2 * np.einsum(
            "ad,bd->ab", embeddings, embeddings, out=np.empty(self.index.pair_shape)
        )

    def scores(self, teams: np.ndarray) -> np.ndarray:
        """Score each full or partial team. Sorting makes the result exactly order-independent."""
        teams = np.sort(teams, axis=1)
        first, second = np.triu_indices(teams.shape[1], 1)
        return sum(
            self.pair_values[teams[:, a], teams[:, b]] for a, b in zip(first, second)
        )

    def score(self, team: Column | str) -> Column:
        """Apply `scores` to a column of equal-length arrays of known champions."""

        @arrow_udf("double")
        def synergy_score(champions: pa.Array) -> pa.Array:
            return pa.array(self.scores(self.index.rows(to_matrix(champions))))

        return synergy_score(team)

    def logits(self, seats: np.ndarray) -> np.ndarray:
        return self.scores(seats[:, :TEAM_SIZE]) - self.scores(seats[:, TEAM_SIZE:])

    def gradient(self, games: Games, salt: int) -> tuple[np.ndarray, list[np.ndarray]]:
        logits = self.logits(games.seats)
        errors = games.errors(logits)
        first, second = np.triu_indices(TEAM_SIZE, 1)
        blue_errors, red_errors = [
            self.sum_by_pair(team[:, first], team[:, second], errors)
            for team in np.hsplit(games.seats, 2)
        ]
        pair_grad = blue_errors - red_errors
        return logits, [2 * (pair_grad + pair_grad.T) @ self.weights[0]]

    def sum_by_pair(
        self, first: np.ndarray, second: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Sum per-game `values` by champion pair into a champion-by-champion matrix."""
        size = len(self.index)
        pair_ids = first.astype(np.int64) * size + second
        totals = np.bincount(
            pair_ids.ravel(), np.repeat(values, pair_ids.shape[1]), size * size
        )
        return totals.reshape(size, size)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        columns = {
            "champion_idx": self.index.codes,
            "synergy_vec": from_matrix(self.weights[0]),
        }
        return {"synergy_vectors": spark.createDataFrame(pa.table(columns))}
