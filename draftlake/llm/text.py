"""Vectorized text processing over flat arrays of code points and word hashes."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from draftlake.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    slice_by_budget,
)
from draftlake.llm.memory import release_freed_memory

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 256 * 1024


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split texts into slices of about `chunk_bytes` bytes; a larger text gets its own slice."""
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + 8, chunk_bytes
    )


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `chunk_bytes` bytes in the `text` column."""
    for batch in batches:
        for chunk_slice in text_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]
        release_freed_memory()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, mapping nulls to "" and invalid UTF-8 to U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in raw]


class CharTable:
    """Lookup table for a character-to-integer function, extended lazily to higher code points."""

    def __init__(self, rule: Callable[[str], int]):
        self._rule = rule
        self._table = np.zeros(0, np.uint32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        missing = range(len(self._table), int(code_points.max(initial=0)) + 1)
        if missing:
            new_entries = np.fromiter(map(self._rule, map(chr, missing)), np.uint32)
            self._table = np.concatenate([self._table, new_entries])
        return self._table.take(code_points)


def _fold_case(char: str) -> int:
    return ord(char.upper().lower()[0] if len(char.upper()) == 1 else char.lower()[0])


# Maps letters, marks and digits to their lowercase code point, and everything else to 0.
CASE_FOLD = CharTable(
    lambda char: _fold_case(char) if unicodedata.category(char)[0] in "LMN" else 0
)


class Texts:
    """Texts concatenated as code points in `codes`, with a newline before, between and after them.

    Text `i` starts at offset `starts[i]`; the extra last entry of `starts` is `len(codes)`.
    """

    def __init__(self, texts: pa.Array):
        strings = decode_texts(texts)
        self.count = len(strings)
        self.starts = 1 + sizes_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
        self.codes = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in `codes` to row indices. The positions must be sorted."""
        return np.repeat(
            np.arange(self.count), np.diff(np.searchsorted(positions, self.starts))
        )


class Words:
    """Case-folded words in a batch of texts. A word is a run of letters, marks and digits."""

    def __init__(self, texts: Texts):
        folded = CASE_FOLD(texts.codes)
        is_word_char = folded != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.rows = texts.row_at(self.starts)
        # Polynomial rolling hash: prefix sums give any substring's hash in one subtraction.
        powers = np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(folded)))
        self._shifts = powers[len(folded) - self.starts]
        self._sums = np.cumsum(np.multiply(powers, folded, out=powers), out=powers)

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_len` characters."""
        ends = (
            self.ends
            if prefix_len is None
            else np.minimum(self.ends, self.starts + prefix_len)
        )
        scaled = (self._sums[ends - 1] - self._sums[self.starts - 1]) * self._shifts
        return mix64(
            scaled * np.uint64(pow(int(GOLDEN_RATIO_64), -len(self._sums), 2**64))
        )

    def grams(
        self, hashes: np.ndarray, offsets: tuple[int, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every n-gram with the given word `offsets`.

        `(0, 1)` gives bigrams and `(0, 2)` skip-grams with a one-word gap. N-grams never span
        two texts.
        """
        count = max(len(hashes) - offsets[-1], 0)
        keys = np.full(count, sum(1 << offset for offset in offsets) % 2**64, np.uint64)
        for offset in offsets:
            keys = keys * GOLDEN_RATIO_64 + hashes[offset : offset + count]
        same_row = self.rows[:count] == self.rows[offsets[-1] :]
        return self.rows[:count][same_row], mix64(keys[same_row])
