"""The neural model: dense ReLU layers over the concatenated embeddings of the ten champions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from draftlake.conventions import GAME_SIZE
from draftlake.models.arrays import chunks, from_matrix, to_matrix
from draftlake.models.base import Games, WinModel
from draftlake.models.champion_index import ChampionIndex, read_vectors
from draftlake.plans.sizing import collect_within_budget

INIT_SCALE = 0.3
# Maximum relative error of a single rounding to float32.
FLOAT32_UNIT_ROUNDOFF = 2.0**-24


@dataclass(frozen=True, eq=False)
class NeuralModel(WinModel):
    """A multilayer perceptron. `weights` holds the embeddings, then each layer's matrix and bias.

    The first layer is linear in each seat's embedding, so the contribution of every champion in
    every seat is precomputed. Each game then needs ten lookups instead of the largest matrix
    multiplication.
    """

    dropout: float = 0.0

    games_per_task: ClassVar[int] = 3_000

    def __post_init__(self):
        if not 0 <= self.dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")

    @classmethod
    def random(
        cls,
        index: ChampionIndex,
        seed: int,
        dims: int = 64,
        hidden: Sequence[int] = (256, 128, 64),
        dropout: float = 0.7,
    ) -> "NeuralModel":
        rng = np.random.default_rng(seed)
        weights = [rng.normal(0, INIT_SCALE, (len(index), dims))]
        for fan_in, fan_out in pairwise([GAME_SIZE * dims, *hidden, 1]):
            weights += [
                rng.uniform(-1, 1, (fan_out, fan_in)) / fan_in**0.5,
                np.zeros(fan_out),
            ]
        return cls(index, tuple(weights), dropout)

    @classmethod
    def from_tables(
        cls, embeddings: DataFrame, layers: DataFrame, dropout: float = 0.0
    ) -> "NeuralModel":
        index, matrix = read_vectors(embeddings, "neural_vec")
        units = collect_within_budget(layers, "the layers table").sort_by("unit")
        weights = [matrix]
        for layer_idx in np.unique(units["layer"].to_numpy()):
            layer = units.filter(pc.field("layer") == layer_idx)
            weights += [
                to_matrix(layer["w"]).astype(float),
                layer["bias"].to_numpy().astype(float),
            ]
        return cls(index, tuple(weights), dropout)

    @property
    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(zip(self.weights[1::2], self.weights[2::2]))

    def logits(self, seats: np.ndarray) -> np.ndarray:
        outputs = [
            self._outputs(seats[chunk], masks=())[-1] for chunk in chunks(len(seats))
        ]
        return np.concatenate(outputs)[:, 0]

    def logits_by_pick(
        self, seats: np.ndarray, open_seats: np.ndarray, pick_mask: np.ndarray
    ) -> np.ndarray:
        """Return Blue's win logit for each candidate champion in each game's open seat.

        `pick_mask` is a boolean game-by-champion mask. Logits are NaN where it is false.
        """
        base_sums = self._other_seats(seats, open_seats)
        logits = np.full(pick_mask.shape, np.nan)
        candidates = np.argwhere(pick_mask)
        for chunk in chunks(len(candidates)):
            games, champions = candidates[chunk].T
            first_layer = (
                self._seat_shares[open_seats[games], champions] + base_sums[games]
            )
            logits[games, champions] = self._onwards(first_layer, ())[-1][:, 0]
        return logits

    def bounds_by_pick(
        self, seats: np.ndarray, open_seats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on all `logits_by_pick`, using a float32 forward pass."""
        base_sums = self._other_seats(seats, open_seats)
        preacts = self._single_shares[open_seats]
        preacts += base_sums.astype(np.float32)[:, None, :]
        outputs = self._in_single_precision._onwards(
            preacts.reshape(-1, preacts.shape[2]), ()
        )
        *hidden, logits = (output.reshape(*preacts.shape[:2], -1) for output in outputs)
        magnitudes = np.abs(base_sums) + self._largest_shares[open_seats]
        error = self._rounding_error(
            magnitudes, [units.max(axis=1) for units in hidden]
        )
        return logits[:, :, 0] - error, logits[:, :, 0] + error

    def gradient(self, games: Games, salt: int) -> tuple[np.ndarray, list[np.ndarray]]:
        first_bias = self.weights[2]
        logits = np.empty(len(games), first_bias.dtype)
        delta = np.empty((len(games), len(first_bias)), first_bias.dtype)
        upper_grads = [np.zeros_like(array) for array in self.weights[3:]]
        for chunk in chunks(len(games)):
            logits[chunk], delta[chunk], chunk_grads = self._propagate(
                games[chunk], salt
            )
            for total, grad in zip(upper_grads, chunk_grads):
                total += grad
        delta_sums = self._sum_by_seat_and_champion(games.seats, delta)
        embedding_grad = (delta_sums @ self._seat_matrices).sum(axis=0)
        first_layer_grad = np.hstack(delta_sums.transpose(0, 2, 1) @ self.weights[0])
        return logits, [
            embedding_grad,
            first_layer_grad,
            delta.sum(axis=0),
            *upper_grads,
        ]

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        embeddings = {
            "champion_idx": self.index.codes,
            "neural_vec": from_matrix(self.weights[0]),
        }
        units = [
            {
                "layer": np.full(len(bias), layer_idx, np.int32),
                "unit": np.arange(len(bias), dtype=np.int32),
                "w": from_matrix(matrix),
                "bias": bias,
            }
            for layer_idx, (matrix, bias) in enumerate(self.layers)
        ]
        return {
            "neural_vectors": spark.createDataFrame(pa.table(embeddings)),
            "dense_layers": spark.createDataFrame(
                pa.concat_tables(map(pa.table, units))
            ),
        }

    @cached_property
    def _seat_matrices(self) -> np.ndarray:
        """The first-layer weights, indexed by (seat, unit, embedding dimension)."""
        return np.stack(np.hsplit(self.weights[1], GAME_SIZE))

    @cached_property
    def _seat_shares(self) -> np.ndarray:
        """Contributions to the first-layer pre-activations, indexed by (seat, champion, unit)."""
        return self.weights[0] @ self._seat_matrices.transpose(0, 2, 1)

    @cached_property
    def _first_seat_with_bias(self) -> np.ndarray:
        return self._seat_shares[0] + self.weights[2]

    @cached_property
    def _single_shares(self) -> np.ndarray:
        return self._seat_shares.astype(np.float32)

    @cached_property
    def _largest_shares(self) -> np.ndarray:
        return np.maximum(self._seat_shares.max(axis=1), -self._seat_shares.min(axis=1))

    @cached_property
    def _in_single_precision(self) -> "NeuralModel":
        """A copy of the model with every layer after the first cast to float32."""
        upper_weights = [array.astype(np.float32) for array in self.weights[3:]]
        return self.with_weights([*self.weights[:3], *upper_weights])

    @cached_property
    def _unsigned_upper_layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(np.abs(matrix), np.abs(bias)) for matrix, bias in self.layers[1:]]

    def _rounding_error(
        self, magnitudes: np.ndarray, hidden: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Bound the float32 rounding error of each game's logit, given per-unit maximum magnitudes.

        The first layer rounds each term twice. Later layers round each term at most once per
        input, plus once each for the weight and the bias. ReLU never amplifies an error. One extra
        rounding per layer covers the much smaller float64 errors.
        """
        error = 3 * FLOAT32_UNIT_ROUNDOFF * magnitudes
        for inputs, (matrix, bias) in zip(hidden, self._unsigned_upper_layers):
            relative_error = (1 + FLOAT32_UNIT_ROUNDOFF) ** (matrix.shape[1] + 3) - 1
            error = (error + relative_error * inputs) @ matrix.T + relative_error * bias
        return error[:, :1]

    def _other_seats(self, seats: np.ndarray, open_seats: np.ndarray) -> np.ndarray:
        """Return each game's first-layer pre-activations without the open seat's contribution."""
        current_picks = seats[np.arange(len(seats)), open_seats]
        return self._first_layer(seats) - self._seat_shares[open_seats, current_picks]

    def _outputs(
        self, seats: np.ndarray, masks: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Run a forward pass and return every layer's output, applying any dropout `masks`."""
        return self._onwards(self._first_layer(seats), masks)

    def _first_layer(self, seats: np.ndarray) -> np.ndarray:
        output = self._first_seat_with_bias.take(seats[:, 0], axis=0)
        for contributions, champions in zip(self._seat_shares[1:], seats.T[1:]):
            output += contributions.take(champions, axis=0)
        return output

    def _onwards(
        self, first_layer: np.ndarray, masks: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        outputs = [first_layer]
        for layer_idx, (matrix, bias) in enumerate(self.layers[1:]):
            hidden = outputs[-1]
            # np.maximum is several times faster with a row of zeros than with a scalar zero.
            np.maximum(hidden, np.zeros(hidden.shape[1], hidden.dtype), out=hidden)
            if masks:
                hidden *= masks[layer_idx]
                hidden *= 1 / (1 - self.dropout)
            outputs.append(hidden @ matrix.T)
            outputs[-1] += bias
        return outputs

    def _propagate(
        self, games: Games, salt: int
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Run the forward and backward passes.

        Returns the logits, the loss gradient w.r.t. the first-layer pre-activations, and the
        weight and bias gradients of the later layers.
        """
        *hidden, output = self._outputs(games.seats, self._dropout_masks(games, salt))
        logits = output[:, 0]
        delta = games.errors(logits)[:, None]
        upper_grads = []
        for (matrix, _), inputs in zip(self.layers[:0:-1], hidden[::-1]):
            upper_grads = [delta.T @ inputs, delta.sum(axis=0), *upper_grads]
            delta /= 1 - self.dropout
            delta = delta @ matrix if len(matrix) > 1 else delta * matrix
            delta *= inputs > 0
        return logits, delta, upper_grads

    def _dropout_masks(self, games: Games, salt: int) -> list[np.ndarray]:
        layer_ends = np.cumsum([len(bias) for _, bias in self.layers[:-1]], dtype=int)
        if not self.dropout or not len(layer_ends):
            return []
        samples = games.random_words(salt, -(-layer_ends[-1] // 4)).view(np.uint16)
        return np.hsplit(samples >= int(self.dropout * 2**16), layer_ends)[:-1]

    def _sum_by_seat_and_champion(
        self, seats: np.ndarray, delta: np.ndarray
    ) -> np.ndarray:
        totals = np.zeros((GAME_SIZE, len(self.index), delta.shape[1]), delta.dtype)
        # Downcast because NumPy uses linear-time radix sort for integers of up to 16 bits.
        downcast_seats = np.ascontiguousarray(
            seats.T, np.min_scalar_type(len(self.index))
        )
        for seat, champions in enumerate(downcast_seats):
            order = np.argsort(champions, kind="stable")
            group_ends = np.cumsum(np.bincount(champions)).tolist()
            for champion, (start, end) in enumerate(pairwise([0, *group_ends])):
                if end > start:
                    delta.take(order[start:end], axis=0).sum(
                        axis=0, out=totals[seat, champion]
                    )
        return totals
