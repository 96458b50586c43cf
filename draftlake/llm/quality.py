"""Quality grading with ordinal cumulative-link regression (McCullagh, 1980) on hashed text.

A single weight vector gives each text a latent score, and ordered thresholds divide that scale into
grades: P(grade >= g) = sigmoid(score - threshold of g).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, sort_array

from draftlake.llm.arrays import GOLDEN_RATIO_64, mix64, runs, sigmoid
from draftlake.llm.fitting import (
    MAX_TRAINING_ROWS,
    SHARD_BYTES,
    fit_averaged_weights,
    sample_labelled_docs,
)
from draftlake.llm.memory import limit_text_batches
from draftlake.llm.shipping import broadcast_model
from draftlake.llm.text import CharTable, Texts, Words, text_slices

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
_GAP_CHARS = 3
_CASE = CharTable(lambda char: 1 if char.isupper() else 2 if char.isdigit() else 0)


class HashedTexts:
    """Sparse matrix of hashed text features, with a token feature and a layout feature per word.

    The layout feature encodes the word's case, the characters after it and whether it repeats a
    nearby word. Values are square roots of relative frequencies, which normalizes for text length.
    """

    def __init__(self, column: pa.Array):
        texts = Texts(column)
        words = Words(texts)
        hashes = words.hashes()
        feature_ids = np.concatenate(
            [hashes, _hash_layout_features(texts, words, hashes)]
        ) >> (64 - FEATURE_BITS)
        sorted_keys = np.sort(
            np.tile(words.rows, 2) << FEATURE_BITS | feature_ids.view(np.int64)
        )
        starts, counts = runs(sorted_keys)
        self.rows, self.features = np.divmod(sorted_keys[starts], NUM_FEATURES)
        self.word_counts = np.bincount(words.rows, minlength=texts.count)
        self.values = np.sqrt(counts / self.word_counts[self.rows])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, weights[self.features] * self.values, len(self.word_counts)
        )


def _hash_layout_features(texts: Texts, words: Words, hashes: np.ndarray) -> np.ndarray:
    features = [_CASE(texts.codes[words.starts]), _CASE(texts.codes[words.ends - 1])]
    next_starts = np.append(words.starts, len(texts.codes))[1:]
    gap_ends = np.minimum(next_starts, texts.starts[words.rows + 1])
    for offset in range(_GAP_CHARS):
        positions = words.ends + offset
        features.append(
            texts.codes.take(positions, mode="clip") * (positions < gap_ends)
        )
    for lag in (1, 2):
        is_repeat = np.zeros(len(hashes), bool)
        same_text = words.rows[lag:] == words.rows[:-lag]
        is_repeat[lag:] = same_text & (hashes[lag:] == hashes[:-lag])
        features.append(is_repeat)
    keys = np.ones(len(hashes), np.uint64)
    for feature in features:
        keys = keys * GOLDEN_RATIO_64 + feature
    return mix64(keys)


def loss_gradients(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds.

    Level `j` is the interval of the latent scale between thresholds `j - 1` and `j`.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[levels], edges[levels + 1]
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = 1 / np.expm1(upper - lower)
    edge_grad = np.bincount(levels, prob_below + gap_term, len(edges))
    edge_grad -= np.bincount(levels + 1, prob_above + gap_term, len(edges))
    return prob_above - prob_below, edge_grad[1:-1]


@dataclass(frozen=True)
class OrdinalLearner:
    """Mini-batch AdaGrad. Learning the log gaps between thresholds keeps them ordered."""

    rate: float = 1.0
    l2: float = 1e-3
    epochs: int = 12
    batch_rows: int = 32

    def __call__(
        self, texts: pa.Array, ratings: np.ndarray, grades: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        levels = np.searchsorted(grades, ratings)
        cum_counts = np.cumsum(np.bincount(levels, minlength=len(grades)) + 0.5)
        thresholds = np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1]))
        threshold_params = np.concatenate([thresholds[:1], np.log(np.diff(thresholds))])
        batches = []
        for start in range(0, len(texts), self.batch_rows):
            batch = slice(start, start + self.batch_rows)
            matrix = HashedTexts(texts[batch])
            feature_ids, matrix.features = np.unique(
                matrix.features, return_inverse=True
            )
            batches.append((matrix, feature_ids, levels[batch]))

        weights = np.zeros(NUM_FEATURES)
        weight_grad_sq_sum = np.ones(NUM_FEATURES)
        param_grad_sq_sum = 100.0
        for matrix, feature_ids, batch_levels in batches * self.epochs:
            batch_weights = weights[feature_ids]
            score_grad, threshold_grad = loss_gradients(
                matrix.scores(batch_weights), batch_levels, thresholds
            )
            loss_grad = np.bincount(
                matrix.features,
                score_grad[matrix.rows] * matrix.values,
                len(feature_ids),
            )
            weight_grad = loss_grad + self.l2 * batch_weights
            weight_grad_sq_sum[feature_ids] += weight_grad**2
            weights[feature_ids] -= (
                self.rate * weight_grad / np.sqrt(weight_grad_sq_sum[feature_ids])
            )

            param_grad = np.cumsum(threshold_grad[::-1])[::-1]
            param_grad[1:] *= np.exp(threshold_params[1:])
            param_grad_sq_sum += param_grad**2
            threshold_params -= self.rate * param_grad / np.sqrt(param_grad_sq_sum)
            thresholds = np.cumsum(
                np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
            )
        feature_ids = np.flatnonzero(weights)
        return np.append(np.arange(-len(thresholds), 0), feature_ids), np.append(
            thresholds, weights[feature_ids]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model: sorted grades, a threshold below each but the lowest, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        learner: OrdinalLearner = OrdinalLearner(),
        max_training_rows: int = MAX_TRAINING_ROWS,
        shard_bytes: int = SHARD_BYTES,
    ) -> "QualityModel":
        """Train on `docs` (doc_id, text) and `ratings` (doc_id, grade), where higher is better.

        At most `max_training_rows` rated documents are used. The scale consists of the integer
        grades in that sample. Null grades are ignored, and with no ratings the only grade is 0.
        """
        sample = sample_labelled_docs(docs, ratings, "grade", max_training_rows)
        grades = np.array(
            sample.agg(sort_array(collect_set("label"))).first()[0] or [0]
        )
        features, values = fit_averaged_weights(
            sample,
            partial(learner, grades=grades),
            NUM_FEATURES + len(grades),
            shard_bytes,
        )
        weights = np.zeros(NUM_FEATURES)
        weights[features[features >= 0]] = values[features >= 0]
        return cls(grades, values[features < 0], weights)

    def rate(self, text: Column | str, min_grade: int) -> Column:
        """Score the full text, returning a struct of `expected_grade` and `tail_probability`.

        The tail probability is P(grade >= `min_grade`). A text that is null or has no words gets
        the lowest grade with probability 1. Rows are scored independently, so identical texts get
        identical scores.
        """
        limit_text_batches()
        model_broadcast = broadcast_model(self)

        @arrow_udf("expected_grade double, tail_probability double")
        def quality(texts: pa.Array) -> pa.Array:
            model = model_broadcast.value
            expected_grades, tail_probs = np.zeros((2, len(texts)))
            for batch in text_slices(texts):
                probs = model.probabilities(texts[batch])
                expected_grades[batch] = probs @ model.grades
                tail_probs[batch] = np.clip(probs @ (model.grades >= min_grade), 0, 1)
            return pa.StructArray.from_arrays(
                [pa.array(expected_grades), pa.array(tail_probs)],
                ["expected_grade", "tail_probability"],
            )

        return quality(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability distribution over the grades."""
        matrix = HashedTexts(texts)
        scores = np.where(matrix.word_counts > 0, matrix.scores(self.weights), -np.inf)
        return np.diff(sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)
