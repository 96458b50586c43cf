"""Hashed word shingle sets, with MinHash sketches and exact Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from draftlake.llm.arrays import mix64, sizes_to_offsets, runs
from draftlake.llm.text import Texts, Words, decode_texts, text_slices

SKETCH_SIZE = 128
_PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class ShingleSets:
    """One sorted array of 64-bit shingle hashes per text. No set is empty."""

    sets: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the shingle set of each text.

        A text with too few words gets one shingle: its words, or the raw text if it has none.
        """
        sets = []
        for batch in text_slices(texts):
            chunk = texts[batch]
            words = Words(Texts(chunk))
            hashes = words.hashes()
            rows, shingles = words.grams(hashes, tuple(range(shingle_words)))
            bounds = np.searchsorted(rows, np.arange(len(chunk) + 1))
            word_bounds = np.searchsorted(words.rows, np.arange(len(chunk) + 1))
            for row in range(len(chunk)):
                if bounds[row] < bounds[row + 1]:
                    sorted_shingles = np.sort(shingles[bounds[row] : bounds[row + 1]])
                    sets.append(
                        sorted_shingles[
                            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                        ]
                    )
                    continue
                content = hashes[word_bounds[row] : word_bounds[row + 1]].tobytes()
                content = content or decode_texts(chunk[row : row + 1])[0].encode()
                sets.append(np.array([xxhash.xxh3_64_intdigest(content)], np.uint64))
        return cls(sets)

    @property
    def sizes(self) -> np.ndarray:
        return np.fromiter(map(len, self.sets), np.int64)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in self.sets]

    def sketches(self) -> np.ndarray:
        """Return a MinHash sketch per set: 16 bits of each of `SKETCH_SIZE` permutation minimums.

        Two sketches agree at a position with probability equal to the sets' Jaccard similarity.
        """
        shingles = np.concatenate(self.sets).astype(np.uint32)
        starts = sizes_to_offsets(self.sizes)[:-1]
        min_hashes = [
            np.minimum.reduceat(shingles * factor, starts) for factor in _PERMUTATIONS
        ]
        return np.stack(min_hashes, axis=1).astype(np.uint16)

    def jaccard(self, other: "ShingleSets") -> np.ndarray:
        """Compute exact pairwise Jaccard similarities with `other` using matrix products."""
        (left_shingles, left_rows), (right_shingles, right_rows) = (
            self._postings(),
            other._postings(),
        )
        if other is self:
            starts, counts = runs(left_shingles)
            shared = left_shingles[starts[counts > 1]]
        else:
            shared = np.intersect1d(
                left_shingles[runs(left_shingles)[0]],
                right_shingles[runs(right_shingles)[0]],
                assume_unique=True,
            )
        overlaps = np.zeros((len(self.sets), len(other.sets)))
        batch_size = max(_MATRIX_CELLS // max(overlaps.shape), 1)
        for start in range(0, len(shared), batch_size):
            columns = shared[start : start + batch_size]
            left = _incidence_matrix(left_shingles, left_rows, len(self.sets), columns)
            right = (
                left
                if other is self
                else _incidence_matrix(
                    right_shingles, right_rows, len(other.sets), columns
                )
            )
            overlaps += left @ right.T
        if other is self:
            np.fill_diagonal(overlaps, self.sizes)
        return overlaps / (self.sizes[:, None] + other.sizes - overlaps)

    def _postings(self) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.concatenate(self.sets)
        order = np.argsort(shingles, kind="stable")
        return shingles[order], np.repeat(np.arange(len(self.sets)), self.sizes)[order]


def _incidence_matrix(
    shingles: np.ndarray, rows: np.ndarray, num_rows: int, columns: np.ndarray
):
    """Build a binary matrix indicating which rows contain each shingle in `columns`."""
    batch = slice(
        np.searchsorted(shingles, columns[0]),
        np.searchsorted(shingles, columns[-1], "right"),
    )
    col_indices = np.searchsorted(columns, shingles[batch])
    present = columns[col_indices] == shingles[batch]
    matrix = np.zeros((num_rows, len(columns)), np.float32)
    matrix[rows[batch][present], col_indices[present]] = 1
    return matrix
