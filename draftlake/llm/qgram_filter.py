"""Approximate passage search using q-gram counts in diagonal bands (Rasmussen et al., 2006).

By the q-gram lemma, a passage of m letters that occurs with at most k edits shares at least
m + 1 - q(k + 1) q-grams with that occurrence, and they lie on k + 1 adjacent diagonals. Bands are
twice that wide and overlap by half, so one band contains them all. A passage starts at every letter
of an item, so hits are counted in a sliding window along each band. Only passages that reach the
threshold are aligned, and the filter has no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from draftlake.llm.arrays import sizes_to_offsets, concat_ranges, runs, slice_by_budget
from draftlake.llm.text import CASE_FOLD, Texts

_HITS_PER_SLICE = 2**20
_ALIGNMENTS_PER_SLICE = 2**11
_MAX_SLOT_BITS = 23


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for leak detection. Only letters and digits are compared, ignoring case.

    Every window of `passage_letters` letters in an item is a passage, so a quote is detected
    wherever it starts and ends in the item; a shorter item is a single passage. A passage may
    differ by `error_rate` edits per letter, rounded down. Items shorter than `min_letters` match by
    chance and are ignored. Q-grams have `q` letters, or fewer if the passage is too short for the
    lemma to guarantee a shared q-gram.
    """

    error_rate: float = 0.1
    q: int = 8
    passage_letters: int = 64
    min_letters: int = 32

    def __post_init__(self):
        if (
            not 0 <= self.error_rate < 1
            or min(self.q, self.passage_letters, self.min_letters) < 1
        ):
            raise ValueError("error_rate must be in [0, 1), and the lengths at least 1")


class _NormalizedTexts:
    """Case-folded letters and digits of a batch of texts; text `i` is `bounds[i]:bounds[i + 1]`."""

    def __init__(self, column: pa.Array):
        self._texts = Texts(column)
        folded = CASE_FOLD(self._texts.codes)
        self._places = np.flatnonzero(folded != 0)
        self.codes = folded.take(self._places)
        self.bounds = np.searchsorted(self._places, self._texts.starts)

    def place_in_text(self, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        clipped = np.clip(places, self.bounds[rows], self.bounds[rows + 1] - 1)
        return self._places[clipped] - self._texts.starts[rows]


class _QGramIndex:
    """Inverted index from q-gram hash to item positions. Collisions only inflate a band's count."""

    def __init__(
        self, q: int, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ):
        counts = sizes - q + 1
        self._q = q
        self._bits = min(int(counts.sum()).bit_length() + 4, _MAX_SLOT_BITS)
        positions = concat_ranges(starts, counts)
        slots = self._slots(codes)[positions]
        self._origins = positions[np.argsort(slots, kind="stable")]
        self._firsts = sizes_to_offsets(
            np.bincount(slots, minlength=2**self._bits)
        ).astype(np.int32)
        self._filled = np.diff(self._firsts) > 0

    def hits(
        self, codes: np.ndarray, overlap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each q-gram hit's item position and diagonal; batches share `overlap` letters."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self._filled.take(slots))
        slots = slots.take(positions).astype(np.intp)
        offsets = self._firsts.take(slots)
        counts = self._firsts.take(slots + 1) - offsets
        for batch in slice_by_budget(counts, _HITS_PER_SLICE):
            batch = slice(
                batch.start,
                np.searchsorted(positions, positions[batch.stop - 1] + overlap),
            )
            item_positions = self._origins.take(
                concat_ranges(offsets[batch], counts[batch])
            )
            yield item_positions, np.repeat(
                positions[batch], counts[batch]
            ) - item_positions

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> (32 - self._bits)


class PassageIndex:
    """Index of item passages, each identified by its start offset in the concatenated items."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        letters = _NormalizedTexts(items)
        lengths = np.diff(letters.bounds)
        self._codes = letters.codes
        self._bounds = letters.bounds
        self._items = np.repeat(np.arange(len(items)), lengths)

        self._sizes = np.minimum(lengths, rule.passage_letters)
        self._budgets = (self._sizes * rule.error_rate + 1e-9).astype(np.int64)
        q_values = np.minimum(rule.q, self._sizes // (self._budgets + 1))
        self._needed = self._sizes + 1 - q_values * (self._budgets + 1)
        self._last_grams = self._sizes - q_values
        self._half_band = int(self._budgets.max(initial=0)) + 1
        self._reach = int(self._sizes.max(initial=0)) + 2 * self._half_band
        self._tables = []
        meets_min_length = lengths >= rule.min_letters
        for q in np.unique(q_values[meets_min_length]).tolist():
            item_ids = np.flatnonzero(meets_min_length & (q_values == q))
            self._tables.append(
                _QGramIndex(q, self._codes, self._bounds[item_ids], lengths[item_ids])
            )

    def search(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Find quotes in each text: chains of passages that overlap in both the item and the text.

        Only a passage's best match in each text is kept, with ties going to the earliest. Returns
        the text's `row`, the `item`, the letter offset of the first `passage` in the item, the
        number of item `letters` covered, the `edits` of the closest passage, and the `start` and
        `end` in the text's code points.
        """
        letters = _NormalizedTexts(texts)
        best_matches = np.zeros((5, 0), np.int64)
        for table in self._tables:
            for hits in table.hits(letters.codes, self._reach):
                matches = [best_matches]
                for candidates in self._full_bands(*hits):
                    matches.extend(
                        self._align(letters, *self._regions(letters, *candidates))
                    )
                matches = np.concatenate(matches, axis=1)
                matches = matches[:, np.lexsort(matches[::-1])]
                best_matches = matches[
                    :, runs(matches[0] * len(self._codes) + matches[1])[0]
                ]
        return self._quotes(letters, best_matches)

    def _quotes(
        self, letters: _NormalizedTexts, matches: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Merge overlapping matches into quotes. `matches` must be sorted by text and passage."""
        rows, passages, edits, starts, ends = matches
        items = self._items[passages]
        passage_ends = passages + self._sizes[items]
        is_quote_start = np.ones(len(rows), bool)
        is_quote_start[1:] = (rows[1:] != rows[:-1]) | (
            passages[1:] >= passage_ends[:-1]
        )
        is_quote_start[1:] |= (starts[1:] >= ends[:-1]) | (ends[1:] <= starts[:-1])
        group_starts = np.flatnonzero(is_quote_start)
        rows = rows[group_starts]
        items = items[group_starts]
        passages = passages[group_starts]
        return {
            "row": rows,
            "item": items,
            "passage": passages - self._bounds[items],
            "letters": np.maximum.reduceat(passage_ends, group_starts) - passages,
            "edits": np.minimum.reduceat(edits, group_starts),
            "start": letters.place_in_text(
                rows, np.minimum.reduceat(starts, group_starts)
            ),
            "end": letters.place_in_text(
                rows, np.maximum.reduceat(ends, group_starts) - 1
            )
            + 1,
        }

    def _full_bands(
        self, item_positions: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (passage, first diagonal) for bands that meet the q-gram threshold."""
        stride = len(self._codes) + self._reach
        hit_keys = diagonals // self._half_band * stride + item_positions
        # Each hit belongs to two bands. Sorting orders the hits in a band by item position.
        hits = np.sort(np.concatenate([hit_keys, hit_keys - stride]))
        bands = hits // stride
        items = self._items.take(hits - bands * stride)
        last_hit_idx = np.arange(len(hits)) + self._needed.take(items) - 1
        slack = self._last_grams.take(items) - (
            hits.take(last_hit_idx, mode="clip") - hits
        )
        qualifying = np.flatnonzero((slack >= 0) & (last_hit_idx < len(hits)))
        hits = hits[qualifying]
        band_offsets = bands[qualifying] * stride
        items = items[qualifying]
        # Select passages spanning the first and last required hits, unless an earlier hit did.
        first_starts = np.maximum(
            hits - slack[qualifying], band_offsets + self._bounds[items]
        )
        last_starts = np.minimum(
            hits, band_offsets + self._bounds[items + 1] - self._sizes[items]
        )
        first_starts[1:] = np.maximum(first_starts[1:], last_starts[:-1] + 1)
        counts = np.maximum(last_starts - first_starts + 1, 0)
        for batch in slice_by_budget(counts, _ALIGNMENTS_PER_SLICE):
            bands, passages = np.divmod(
                concat_ranges(first_starts[batch], counts[batch]), stride
            )
            yield passages, bands * self._half_band

    def _regions(
        self, letters: _NormalizedTexts, passages: np.ndarray, band_starts: np.ndarray
    ) -> np.ndarray:
        """Return the text row, passage and band start for each text that a band intersects."""
        band_starts = band_starts + passages
        band_ends = (
            band_starts + self._sizes[self._items[passages]] + 2 * self._half_band
        )
        first_rows = np.searchsorted(letters.bounds[1:], band_starts, "right")
        counts = np.maximum(
            np.searchsorted(letters.bounds[:-1], band_ends) - first_rows, 0
        )
        return np.stack(
            [
                concat_ranges(first_rows, counts),
                *np.repeat([passages, band_starts], counts, axis=1),
            ]
        )

    def _align(
        self,
        letters: _NormalizedTexts,
        rows: np.ndarray,
        passages: np.ndarray,
        band_starts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Run a vectorized banded alignment of all passages, one passage letter per step.

        Each cell encodes edits * width + the start column of its alignment. Yields the text row,
        passage, edits, start and end of each alignment within its edit budget.
        """
        width = 2 * self._half_band
        positions = band_starts + np.arange(self._reach)[:, None]
        in_text = (positions >= letters.bounds[rows]) & (
            positions < letters.bounds[rows + 1]
        )
        windows = letters.codes.take(positions, mode="clip") * in_text
        cells = np.tile(np.arange(width, dtype=np.int32)[:, None], len(rows))
        active = np.arange(len(rows))
        sizes, max_edits = (
            x[self._items[passages]] for x in (self._sizes, self._budgets)
        )
        step = 0
        while len(active):
            passage_codes = self._codes.take(passages[active] + step)
            mismatches = (
                windows[step : step + width].take(active, axis=1) != passage_codes
            )
            prev_cells = cells
            cells = cells + mismatches * np.int32(width)
            np.minimum(cells[:-1], prev_cells[1:] + width, out=cells[:-1])
            for column in range(1, width):
                np.minimum(cells[column], cells[column - 1] + width, out=cells[column])
            step += 1
            best_cells = cells.min(axis=0)
            within_budget = best_cells // width <= max_edits[active]
            finished = sizes[active] == step
            if (is_match := within_budget & finished).any():
                matched = active[is_match]
                end_col = cells[:, is_match].argmin(axis=0)
                edits, start_col = np.divmod(best_cells[is_match], width)
                span = (
                    band_starts[matched] + start_col,
                    band_starts[matched] + end_col + step,
                )
                yield np.stack([rows[matched], passages[matched], edits, *span])
            if not (still_active := within_budget & ~finished).all():
                cells = cells.compress(still_active, axis=1)
                active = active[still_active]
