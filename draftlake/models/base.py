"""The base interface for win prediction models, used by scoring and training."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat

from draftlake.models.arrays import to_matrix
from draftlake.models.champion_index import ChampionIndex


@dataclass(frozen=True)
class Games:
    """A batch of games within a Spark task.

    `seats` holds the matrix row indices of each game's ten champions, Blue team first.
    """

    keys: np.ndarray
    seats: np.ndarray
    labels: np.ndarray

    def __len__(self) -> int:
        return len(self.labels)

    def __getitem__(self, chosen: np.ndarray | slice) -> "Games":
        return Games(self.keys[chosen], self.seats[chosen], self.labels[chosen])

    def losses(self, logits: np.ndarray) -> np.ndarray:
        """Return the log loss for each game."""
        return np.logaddexp(0, logits) - self.labels * logits

    def errors(self, logits: np.ndarray) -> np.ndarray:
        """Return predicted probability minus label: the loss gradient w.r.t. each game's logit."""
        return (1 + np.tanh(logits / 2)) / 2 - self.labels

    def random_words(self, salt: int, count: int) -> np.ndarray:
        """Generate `count` random 64-bit words per game.

        Uses SplitMix64 (Steele, Lea and Flood, 2014). The output depends only on the game key and
        the salt, so it is deterministic across task retries.
        """
        strides = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        words = (self.keys ^ np.uint64(salt))[:, None] + strides
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            words ^= words >> shift
            words *= np.uint64(multiplier)
        return words ^ (words >> 31)


@dataclass(frozen=True, eq=False)
class WinModel(ABC):
    """Predicts Blue's win logit from the ten picks. Model size is bounded by `ChampionIndex`."""

    index: ChampionIndex
    weights: tuple[np.ndarray, ...]

    # Below this many games, the overhead of an extra task outweighs the added parallelism.
    games_per_task: ClassVar[int] = 50_000

    @abstractmethod
    def logits(self, seats: np.ndarray) -> np.ndarray:
        """Return Blue's win logit for each game."""

    @abstractmethod
    def gradient(self, games: Games, salt: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return training-mode logits and the gradient of the total loss for each weight array."""

    @abstractmethod
    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Serialize the model to DataFrames keyed by table name."""

    def with_weights(self, weights: Iterable[np.ndarray]) -> Self:
        return replace(self, weights=tuple(weights))

    def logit(
        self, blue_col: str = "blue_champions", red_col: str = "red_champions"
    ) -> Column:
        """Return Blue's win logit as a column. Each input column must hold five known champions."""

        @arrow_udf("double")
        def logit(champions: pa.Array) -> pa.Array:
            return pa.array(self.logits(self.index.rows(to_matrix(champions))))

        return logit(concat(blue_col, red_col))
