"""Toxicity scoring by sparse logistic regression, fitted by FTRL-Proximal (McMahan et al., 2013).

Features indicate the presence of a word n-gram, skip-gram or word stem. They are not normalized by
text length, so a toxic term has the same weight in a long document as in a short one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from draftlake.llm.arrays import find_in_sorted, runs, sigmoid
from draftlake.llm.fitting import (
    MAX_TRAINING_ROWS,
    SHARD_BYTES,
    fit_averaged_weights,
    sample_labelled_docs,
)
from draftlake.llm.memory import limit_text_batches, release_freed_memory
from draftlake.llm.shipping import broadcast_model
from draftlake.llm.text import Texts, Words, text_slices

TOXICITY_THRESHOLD = 0.5
# Word offsets for unigrams, bigrams, and skip-grams with a gap of one or two words.
GRAM_SHAPES = ((0,), (0, 1), (0, 2), (0, 3))
# Prefix lengths used as stems, so learned weights generalize to other forms of a word.
STEM_LETTERS = (5, 7)
# Wide enough that a clean text's thousands of feature hashes won't collide with a toxic feature.
FEATURE_BITS = 47
_BLOOM_BITS = 22
_BIAS_ID = -1


@dataclass(frozen=True)
class FeatureCounts:
    """Class counts and per-class document frequencies for the full training sample.

    `features` is sorted and limited to features in at least two toxic texts, since a single text
    is not enough evidence.
    """

    features: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_texts: int
    texts: int

    @classmethod
    def of(cls, sample: DataFrame) -> "FeatureCounts":
        """Compute the counts over all rows of `sample` (text, label)."""
        toxic_freqs = (
            _document_frequencies(sample.filter("label > 0"))
            .filter("texts > 1")
            .toArrow()
        )
        features, toxic_freqs = (
            column.to_numpy() for column in toxic_freqs.sort_by("feature").columns
        )
        clean_table = _document_frequencies(
            sample.filter("label <= 0"), features
        ).toArrow()
        clean_freqs = np.zeros_like(toxic_freqs)
        clean_freqs[np.searchsorted(features, clean_table["feature"].to_numpy())] = (
            clean_table["texts"].to_numpy()
        )
        doc_counts = sample.selectExpr("count_if(label > 0)", "count(*)").first()
        return cls(features, toxic_freqs, clean_freqs, *doc_counts)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-feature learning rate `alpha / (beta + sqrt(sum(grad**2)))`.

    `l1` and `l2` are per-epoch regularization strengths. A feature's value is its squared log-count
    ratio (after Wang and Manning, 2012), shrunk towards zero by a pseudocount of `smoothing`.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.5
    l2: float = 0.0
    epochs: int = 8
    smoothing: float = 4.0

    def __call__(
        self, texts: pa.Array, labels: np.ndarray, counts: FeatureCounts
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit one shard's partial weights; summing them across shards gives the model.

        Each feature's regularization and weight are scaled by the shard's fraction of the texts
        containing it, so a rare term is not diluted by shards where it never occurs.
        """
        features = counts.features
        examples = []
        for chunk_slice in text_slices(texts):
            rows, keys = _extract_distinct_features(texts[chunk_slice])
            found, positions = find_in_sorted(features, keys)
            split_points = np.searchsorted(
                rows[found], np.arange(1, chunk_slice.stop - chunk_slice.start)
            )
            examples += np.split(positions.astype(np.int32), split_points)

        toxic_rate = (counts.toxic_texts + 0.5) / (counts.texts + 1)
        values = self._feature_values(counts, toxic_rate)
        examples = [example[values[example] > 0] for example in examples]
        shard_freqs = np.zeros(len(features), np.int32)
        for example in examples:
            shard_freqs[example] += 1
        active = np.flatnonzero(shard_freqs)
        local_idx = np.cumsum(shard_freqs > 0, dtype=np.int32) - 1
        examples = [local_idx[example] for example in examples]
        values, shard_fractions = values[active], shard_freqs[active] / (
            counts.toxic[active] + counts.clean[active]
        )
        prior_logit = math.log(toxic_rate / (1 - toxic_rate))
        weights, bias = self.descend(
            examples, labels > 0, values, prior_logit, shard_fractions
        )
        nonzero = np.flatnonzero(weights)
        weights = np.append(
            (weights * values * shard_fractions)[nonzero],
            bias * len(labels) / counts.texts,
        )
        return np.append(features[active[nonzero]], _BIAS_ID), weights

    def descend(
        self,
        examples: list[np.ndarray],
        labels: np.ndarray,
        values: np.ndarray,
        bias: float,
        reg_fractions: np.ndarray | float = 1.0,
    ) -> tuple[np.ndarray, float]:
        """Fit weights and a bias to `examples`, each an array of indices into `values`.

        `reg_fractions` is the fraction of each feature's regularization applied to these examples.
        """
        reg_fractions = np.broadcast_to(reg_fractions, len(values))
        linear_accum = np.zeros(len(values))
        grad_sq_accum = np.zeros(len(values))
        bias_grad_sq = 0.0
        for epoch in range(1, self.epochs + 1):
            for example, label in zip(examples, labels):
                linear = linear_accum[example]
                grad_sq = grad_sq_accum[example]
                value = values[example]
                weights = self._weights(linear, grad_sq, epoch * reg_fractions[example])
                error = sigmoid(weights @ value + bias) - label
                gradient = error * value
                new_grad_sq = grad_sq + gradient**2
                sigma = (np.sqrt(new_grad_sq) - np.sqrt(grad_sq)) / self.alpha
                linear_accum[example], grad_sq_accum[example] = (
                    linear + gradient - sigma * weights,
                    new_grad_sq,
                )
                bias_grad_sq += error**2
                bias -= self.alpha * error / (self.beta + math.sqrt(bias_grad_sq))
        return (
            self._weights(linear_accum, grad_sq_accum, self.epochs * reg_fractions),
            bias,
        )

    def _weights(
        self, linear: np.ndarray, grad_sq: np.ndarray, reg_scale: np.ndarray
    ) -> np.ndarray:
        """Apply the closed-form proximal step; weights are zero within the L1 threshold."""
        thresholded = (
            np.clip(linear, -self.l1 * reg_scale, self.l1 * reg_scale) - linear
        )
        return thresholded / (
            (self.beta + np.sqrt(grad_sq)) / self.alpha + self.l2 * reg_scale
        )

    def _feature_values(self, counts: FeatureCounts, toxic_rate: float) -> np.ndarray:
        toxic = counts.toxic / toxic_rate
        clean = counts.clean / (1 - toxic_rate)
        ratio = (toxic + self.smoothing) / (clean + self.smoothing)
        return (np.maximum(np.log(ratio), 0) / 2) ** 2


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding the sorted features selected by L1 regularization and their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        learner: Ftrl = Ftrl(),
        max_training_rows: int = MAX_TRAINING_ROWS,
        max_weights: int = 1_000_000,
        shard_bytes: int = SHARD_BYTES,
    ) -> "ToxicityModel":
        """Train on `docs` (doc_id, text) and `labels` (doc_id, toxic), joined on `doc_id`.

        Uses at most `max_training_rows` labelled documents and keeps at most `max_weights` weights
        (16 bytes each). Null labels are ignored. If there are no labels, every text scores 0.
        """
        sample = sample_labelled_docs(docs, labels, "toxic", max_training_rows)
        counts_bc = broadcast_model(FeatureCounts.of(sample))

        def fit_shard(
            texts: pa.Array, shard_labels: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return learner(texts, shard_labels, counts_bc.value)

        features, weights = fit_averaged_weights(
            sample, fit_shard, max_weights, shard_bytes, weighted=True
        )
        counts_bc.unpersist()
        return cls(features[1:], weights[1:], weights[0] if len(weights) else -math.inf)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a full text is toxic. Null or empty texts use only the bias."""
        limit_text_batches()
        model_bc = broadcast_model(self)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk_slice in text_slices(texts):
                scores[chunk_slice] = sigmoid(
                    model_bc.value._logits(texts[chunk_slice])
                )
            return pa.array(scores)

        return toxicity(text)

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Bloom filter on the features' leading bits, so most keys skip the binary search."""
        bloom_filter = np.zeros(2**_BLOOM_BITS, bool)
        bloom_filter[self.features >> (FEATURE_BITS - _BLOOM_BITS)] = True
        return bloom_filter

    def _logits(self, texts: pa.Array) -> np.ndarray:
        rows, keys = _extract_distinct_features(texts, self._sieve)
        found, positions = find_in_sorted(self.features, keys)
        return self.bias + np.bincount(rows[found], self.weights[positions], len(texts))


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = Words(Texts(texts))
    hashes = words.hashes()
    for offsets in GRAM_SHAPES:
        yield words.grams(hashes, offsets)
    for prefix_len in STEM_LETTERS:
        yield words.grams(words.hashes(prefix_len) + np.uint64(prefix_len), (0,))


def _extract_distinct_features(
    texts: pa.Array, bloom_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature) pairs in one chunk of texts, sorted by row."""
    pairs = []
    for rows, hashes in _iter_ngrams(texts):
        keys = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        if bloom_filter is not None:
            candidates = np.flatnonzero(
                bloom_filter[keys >> (FEATURE_BITS - _BLOOM_BITS)]
            )
            rows, keys = rows[candidates], keys[candidates]
        pairs.append(rows << FEATURE_BITS | keys)
    sorted_pairs = np.sort(np.concatenate(pairs))
    return np.divmod(sorted_pairs[runs(sorted_pairs)[0]], 2**FEATURE_BITS)


def _document_frequencies(
    docs: DataFrame, vocab: np.ndarray | None = None
) -> DataFrame:
    """Count the `texts` containing each `feature`, optionally limited to a sorted `vocab`."""
    limit_text_batches()
    vocab_bc = broadcast_model(vocab)

    def iter_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for chunk_slice in text_slices(batch["text"]):
                yield np.unique(
                    _extract_distinct_features(batch["text"][chunk_slice])[1],
                    return_counts=True,
                )
            release_freed_memory()

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in iter_counts(batches):
            yield pa.record_batch({"feature": keys, "texts": counts})

    def count_in_vocab(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocab_bc.value), np.int64)
        for keys, counts in iter_counts(batches):
            found, positions = find_in_sorted(vocab_bc.value, keys)
            totals[positions] += counts[found]
        yield pa.record_batch(
            {"feature": vocab_bc.value[totals > 0], "texts": totals[totals > 0]}
        )

    return (
        docs.select("text")
        .mapInArrow(
            count_all if vocab is None else count_in_vocab,
            "feature bigint, texts bigint",
        )
        .groupBy("feature")
        .agg(F.sum("texts").cast("int").alias("texts"))
    )
