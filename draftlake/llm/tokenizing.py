"""Tokenize documents and split the token ids to fit a model's context length."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from draftlake.llm.arrays import sizes_to_offsets, concat_ranges
from draftlake.llm.memory import limit_text_batches
from draftlake.llm.shipping import broadcast_model
from draftlake.llm.text import chunks, decode_texts

CACHED_WORDS = 2_000_000
_CHUNK_BYTES = 4 * 1024 * 1024
_WORDS_PER_CALL = 1024
_IDS = pa.list_(pa.uint32())
# Latin and Cyrillic letters that remain one character after Unicode normalization and lowercasing.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
_STOPS = ".,;:!?"
_PROBE = (
    " The cat's  CAT,\tcat.\r\nÉté été!? (a1b) 2024 x-y 'll İ. ΟΔΟΣ Дом; 世界。\n\n"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `eos_id`, and split into pieces of `max_length` ids.

    The output columns are doc_id, piece (zero-based), start (token offset in the document), length,
    and `ids` as little-endian uint32 values. Only a document's last piece may be shorter than
    `max_length`. A null or empty text yields only the EOS token. Rows are processed independently,
    so duplicate rows and null document ids are preserved.
    """
    limit_text_batches()
    encoder_bc = broadcast_model(Encoder(Tokenizer.from_file(tokenizer_path)))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for chunk in chunks(batches, _CHUNK_BYTES):
            encoded = encoder_bc.value.encode(chunk["text"])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
            ).astype("<u4")
            piece_counts = token_counts // max_length + 1
            rows = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_idx = concat_ranges(0 * piece_counts, piece_counts)
            lengths = np.minimum(
                token_counts[rows] + 1 - piece_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": lengths,
                    "ids": _array_from_offsets(
                        pa.py_buffer(ids), 4 * sizes_to_offsets(lengths), pa.binary()
                    ),
                }
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word when doing so gives the same output.

    Caching applies to tokenizers that use an end-of-word suffix, ignore case and drop whitespace.
    Other tokenizers encode full texts. Workers reuse the encoder and its cache across tasks.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without truncating or adding special tokens."""
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array(decode_texts(texts))
        texts = texts.cast(pa.string()).fill_null("")
        return self._by_word(texts) if self.works_by_word else self._directly(texts)

    @cached_property
    def works_by_word(self) -> bool:
        probe = pa.array([_PROBE])
        return bool(self._ends_word.any()) and self._by_word(probe) == self._directly(
            probe
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocab.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            mask[
                [
                    token_id
                    for token, token_id in vocab.items()
                    if token.endswith(suffix)
                ]
            ] = True
        return mask

    def _directly(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids_of, texts.to_pylist()), _IDS, size=len(texts))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        part_ids = self._cached(parts.dictionary).take(parts.indices)
        word_ids = _merge_lists(part_ids, np.arange(0, len(part_ids) + 1, 2))
        return _merge_lists(word_ids.take(words.indices), word_lists.offsets.to_numpy())

    def _cached(self, words: pa.Array) -> pa.ListArray:
        if len(self._known) > CACHED_WORDS:
            self._known, self._known_ids = self._known[:0], self._known_ids[:0]
        word_idx = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        plain = np.asarray(pc.match_substring_regex(words.take(misses), _PLAIN_WORD))
        cache_idx[np.append(misses[plain], misses[~plain])] = len(
            self._known
        ) + np.arange(len(misses))
        plain, other = words.take(misses[plain]), words.take(misses[~plain])
        ids = pa.concat_arrays(
            [self._known_ids, self._in_bulk(plain), self._directly(other)]
        )
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, plain, other]),
            ids,
        )
        return ids.take(cache_idx)

    def _in_bulk(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words in batches, then split the ids at end-of-word tokens."""
        lines = map(" ".join, batched(words.to_pylist(), _WORDS_PER_CALL))
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, lines)), np.uint32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._directly(words)
        return pa.ListArray.from_arrays(np.append(0, ends), ids)


def _split_trailing_punctuation(words: pa.StringArray) -> pa.StringArray:
    """Split each word into two consecutive entries.

    A plain word yields its ASCII-lowercased form and its trailing punctuation. Any other word
    yields itself and an empty string.
    """
    stripped = pc.ascii_rtrim(words, _STOPS)
    is_plain = pc.match_substring_regex(stripped, _PLAIN_WORD)
    words = pc.if_else(is_plain, pc.ascii_lower(words), words)
    offsets = np.repeat(sizes_to_offsets(pc.binary_length(words).to_numpy()), 2)[:-1]
    offsets[1::2] += pc.binary_length(pc.if_else(is_plain, stripped, words)).to_numpy()
    return _array_from_offsets(words.buffers()[2], offsets, pa.string())


def _array_from_offsets(
    data: pa.Buffer, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, offsets_buffer, data])


def _merge_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
