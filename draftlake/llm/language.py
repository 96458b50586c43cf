"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, which are scored using character trigrams.
Viterbi decoding over these scores, with a penalty for each language switch, produces the spans.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, struct

from draftlake.llm.arrays import sizes_to_offsets, runs
from draftlake.llm.memory import limit_text_batches
from draftlake.llm.shipping import broadcast_model
from draftlake.llm.text import CASE_FOLD, CharTable, Texts, chunks, text_slices
from draftlake.plans.sizing import collect_bounded
from draftlake.plans.workspace import materialize

UNDETERMINED = "und"

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ID 0 is reserved for non-letters, and the last ID for letters in unlisted scripts.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
TRIGRAM_BITS = 18
NUM_TRIGRAM_BUCKETS = 2**TRIGRAM_BITS
# Cap each word's evidence against a language so that a name or code does not start a new span.
MAX_WORD_EVIDENCE = 6.0

_SMOOTHING = 1e-7
_VITERBI_BYTES = 32 * 1024 * 1024
_LANGUAGES_PER_FLUSH = 64
_RESULT_SCHEMA = "lang string, score double, spans array<struct<start bigint, end bigint, lang string>>"


def _script_id(char: str) -> int:
    if not char.isalpha():
        return 0
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        if any(first <= ord(char) <= last for first, last in blocks):
            return script_id
    return NUM_SCRIPTS - 1


_SCRIPT = CharTable(_script_id)
_IN_WORD = CharTable(lambda char: unicodedata.category(char)[0] in "LM")


class _CharFeatures:
    """Per-character script IDs and hash buckets of centered trigrams. Both are 0 outside words."""

    def __init__(self, texts: Texts):
        self.scripts = _SCRIPT(texts.codes)
        self.inside = _IN_WORD(texts.codes).astype(bool)
        letters = CASE_FOLD(texts.codes) * self.inside
        hashes = np.zeros(len(letters), np.uint32)
        for shifted in (np.roll(letters, 1), letters, np.roll(letters, -1)):
            hashes = (hashes + shifted) * np.uint32(0x9E3779B1)
        self.trigrams = (
            np.maximum(hashes >> (32 - TRIGRAM_BITS), 1) * self.inside
        ).astype(np.intp)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word start and end offsets. A word is a run of letters and marks in one script."""
        left, right = self.scripts[:-1], self.scripts[1:]
        same_word = (
            self.inside[:-1] & self.inside[1:] & ((left == right) | (left * right == 0))
        )
        starts = np.flatnonzero(self.inside[1:] & ~same_word) + 1
        return starts, np.flatnonzero(self.inside[:-1] & ~same_word) + 1


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-probabilities and supported scripts for each language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, min_script_share: float = 0.05, max_languages: int = 256
    ) -> "LanguageModel":
        """Fit a model on trigram and script counts from `docs` (text, lang), ignoring nulls.

        A language is a candidate for any script with at least `min_script_share` of its letters.
        The model uses 1 MiB per language, and `max_languages` limits its size before broadcast.
        """
        limit_text_batches()
        counts = materialize(
            docs.select("text", "lang")
            .dropna()
            .mapInArrow(
                _count_trigrams_and_scripts, "lang string, bucket bigint, count bigint"
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
        )
        distinct_languages = collect_bounded(
            counts.select("lang").distinct(), max_languages, "the language list"
        )
        languages = distinct_languages["lang"].combine_chunks().sort()
        count_table = counts.toArrow()
        count_matrix = np.zeros(
            (len(languages), NUM_TRIGRAM_BUCKETS + NUM_SCRIPTS), np.float32
        )
        rows = pc.index_in(count_table["lang"], languages).to_numpy()
        count_matrix[rows, count_table["bucket"].to_numpy()] = count_table[
            "count"
        ].to_numpy()
        trigram_freqs, script_freqs = (
            part / np.maximum(part.sum(axis=1, keepdims=True), 1)
            for part in np.split(count_matrix, [NUM_TRIGRAM_BUCKETS], axis=1)
        )
        # Each letter appears in three trigrams, so divide by 3 to avoid overcounting.
        log_probs = np.log(trigram_freqs + _SMOOTHING) / 3
        return cls(
            tuple(languages.to_pylist()), log_probs, script_freqs >= min_script_share
        )

    def identify(self, text: Column | str, switch_penalty: float = 10.0) -> Column:
        """Return a struct column with each text's dominant `lang`, `score` and `spans`.

        Spans are (start, end, lang) in code points, end exclusive. `lang` is the language with
        the highest expected letter count, and `score` is its expected fraction of all letters.
        Ties and texts entirely in unsupported scripts resolve to the first language by name.
        The result is `und` with score 0 and no spans if the text is null or has no letters, or
        if the model is empty.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(
                f"struct<{_RESULT_SCHEMA}>"
            )
        limit_text_batches()
        model_broadcast = broadcast_model(self)

        @arrow_udf(_RESULT_SCHEMA)
        def language(texts: pa.Array) -> pa.Array:
            model = model_broadcast.value
            parts = text_slices(texts, _VITERBI_BYTES // max(len(model.languages), 4))
            return pa.concat_arrays(
                [model._label(texts[part], switch_penalty) for part in parts]
            )

        return language(text)

    def _label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        scored = [
            self._score_words(texts[part], part.start) for part in text_slices(texts)
        ]
        rows, starts, ends, scores = map(np.concatenate, zip(*scored))
        path = viterbi_decode(
            scores, np.bincount(rows, minlength=len(texts)), switch_penalty
        )

        span_offsets, span_sizes = runs(rows * len(self.languages) + path)
        span_scores = np.add.reduceat(scores, span_offsets, dtype=np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        letter_counts = np.add.reduceat(ends - starts, span_offsets)
        expected = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            expected,
            rows[span_offsets],
            odds * (letter_counts / odds.sum(axis=1))[:, None],
        )

        labels = pa.array([*self.languages, UNDETERMINED])
        span_counts = np.bincount(rows[span_offsets], minlength=len(texts))
        spans = pa.StructArray.from_arrays(
            [
                pa.array(starts[span_offsets]),
                pa.array(ends[span_offsets + span_sizes - 1]),
                labels.take(path[span_offsets]),
            ],
            ["start", "end", "lang"],
        )
        return pa.StructArray.from_arrays(
            [
                labels.take(
                    np.where(span_counts, expected.argmax(axis=1), len(self.languages))
                ),
                pa.array(
                    expected.max(axis=1)
                    / np.where(span_counts, expected.sum(axis=1), 1)
                ),
                pa.ListArray.from_arrays(sizes_to_offsets(span_counts), spans),
            ],
            ["lang", "score", "spans"],
        )

    def _score_words(self, column: pa.Array, row_offset: int) -> tuple[np.ndarray, ...]:
        """Return each word's row index, start, end and language scores relative to its best."""
        texts = Texts(column)
        features = _CharFeatures(texts)
        starts, ends = features.words()
        scripts = np.maximum.reduceat(features.scripts, starts)
        candidates = self.written_in[:, scripts]
        scores = np.zeros(candidates.shape, np.float32)
        for language in np.flatnonzero(candidates.any(axis=1)):
            char_scores = self.log_probabilities[language].take(features.trigrams)
            scores[language] = np.add.reduceat(char_scores, starts)
        has_candidate = candidates.any(axis=0)
        best = np.where(candidates | ~has_candidate, scores, -np.inf).max(axis=0)
        scores = np.where(
            candidates, np.maximum(scores - best, -MAX_WORD_EVIDENCE), -np.inf
        )
        scores[:, ~has_candidate] = 0

        alpha_indices = np.flatnonzero(scripts)
        rows = texts.row_at(starts[alpha_indices])
        starts, ends = (
            offsets[alpha_indices] - texts.starts[rows] for offsets in (starts, ends)
        )
        return rows + row_offset, starts, ends, scores.T[alpha_indices]


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the Viterbi paths for a batch of sequences with concatenated `scores`.

    Sequences are decoded together, longest first, so each loop runs once per step of the longest.
    """
    order = np.argsort(-lengths, kind="stable")
    offsets = sizes_to_offsets(lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    path_scores = np.zeros((len(lengths), scores.shape[1]), np.float32)
    backpointers = np.zeros(len(scores), np.intp)
    stay_mask = np.zeros(scores.shape, bool)
    sequence_indices = np.arange(len(lengths))
    for step, count in enumerate(active_counts):
        positions = offsets[:count] + step
        current = path_scores[:count]
        backpointers[positions] = best_states = current.argmax(axis=1)
        current -= current[sequence_indices[:count], best_states][:, None]
        stay_mask[positions] = current >= -switch_penalty
        np.maximum(current, -switch_penalty, out=current)
        current += scores.take(positions, axis=0)

    path = np.zeros(len(scores), np.intp)
    states = path_scores.argmax(axis=1)
    for step in reversed(range(len(active_counts))):
        positions = offsets[: active_counts[step]] + step
        state = states[: active_counts[step]]
        path[positions] = state
        np.copyto(state, backpointers[positions], where=~stay_mask[positions, state])
    return path


def _count_trigrams_and_scripts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each language's trigrams and letters per script, with script buckets stored last."""
    counts = defaultdict(lambda: np.zeros(NUM_TRIGRAM_BUCKETS + NUM_SCRIPTS, np.int64))

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            language, totals = counts.popitem()
            totals[[0, NUM_TRIGRAM_BUCKETS]] = 0
            buckets = np.flatnonzero(totals)
            labels = pa.repeat(language, len(buckets))
            yield pa.record_batch(
                {"lang": labels, "bucket": buckets, "count": totals[buckets]}
            )

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for chunk in chunks([batch.filter(pc.equal(batch["lang"], language))]):
                features = _CharFeatures(Texts(chunk["text"]))
                counts[language][:NUM_TRIGRAM_BUCKETS] += np.bincount(
                    features.trigrams, minlength=NUM_TRIGRAM_BUCKETS
                )
                counts[language][NUM_TRIGRAM_BUCKETS:] += np.bincount(
                    features.scripts, minlength=NUM_SCRIPTS
                )
            if len(counts) >= _LANGUAGES_PER_FLUSH:
                yield from flush()
    yield from flush()
