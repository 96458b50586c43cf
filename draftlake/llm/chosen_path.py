"""Candidate generation with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each bucket of sets samples an average of 1 / threshold sketch positions and splits on the token
at each one. A similar pair is therefore expected to share one child bucket, while dissimilar pairs
are separated. Small buckets are compared by brute force, as are dense buckets (mostly similar
members), which splitting would duplicate rather than shrink. Independent runs recover the pairs
that a single run misses, and all runs share the same shuffles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    lit,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from draftlake.llm.arrays import (
    GOLDEN_RATIO_64,
    connected_components,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    slice_by_budget,
)
from draftlake.llm.shingles import SKETCH_SIZE
from draftlake.llm.staging import materialize_coalesced
from draftlake.plans.joins import lookup_join

LEVELS_PER_SHUFFLE = 3
# A bucket is dense when its sampled similarity reaches this fraction of the threshold.
DENSE_SHARE = 0.9
_DENSITY_SAMPLE = 6
_PATHS_PER_SLICE = 2**18
_PAIRS_PER_SLICE = 2**14


@dataclass(frozen=True)
class ChosenPath:
    """Candidate search that finds a pair at `threshold` with probability at least `recall`.

    The bound assumes the worst case, where a pair's buckets stay oversized down to `max_depth`.
    Most buckets fall below `bucket_limit` much earlier, so their pairs are almost always found.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 256
    max_depth: int = 12
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.max_depth >= 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and max_depth positive"
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching sketch tokens for a candidate; uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds), (1 - self.recall) / 100)
        )

    @cached_property
    def runs(self) -> int:
        """Minimum runs to reach `recall`, from the branching process's extinction probability."""
        agreement = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        miss_prob = np.zeros(SKETCH_SIZE + 1)
        for _ in range(self.max_depth):
            child_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        miss_prob[: self.min_agreement] = 1
        for num_runs in range(1, 10_000):
            if self._agreement_odds @ miss_prob**num_runs <= 1 - self.recall:
                return num_runs
        raise ValueError("no number of runs reaches this recall; lower it or max_depth")

    @property
    def _agreement_odds(self) -> np.ndarray:
        p, n = self.threshold, SKETCH_SIZE
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    def candidate_cells(self, sets: DataFrame) -> DataFrame:
        """Group `sets` (doc_id, sketch) into overlapping cells that contain the similar pairs.

        Returns one row per `cell` and `doc_id`, with the cell's minimum id as `leader`. Pairs are
        never enumerated, so a group of n near-duplicates produces O(n) rows.
        """
        root_paths = mix64(
            np.arange(1, self.runs + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            + np.uint64(self.seed)
        )
        frontier = sets.select(
            "doc_id", "sketch", lit(root_paths.view(np.int64).tolist()).alias("paths")
        )
        small_buckets, unsplit_buckets = [], []
        for depth in range(0, self.max_depth, LEVELS_PER_SHUFFLE):
            levels = min(LEVELS_PER_SHUFFLE, self.max_depth - depth)
            members = self._split(frontier, levels)
            small_buckets.append(members.filter(col("size") <= self.bucket_limit))
            oversized = members.filter(col("size") > self.bucket_limit)
            if depth + levels == self.max_depth or oversized.isEmpty():
                unsplit_buckets.append(oversized)
                break
            oversized = lookup_join(
                oversized, self._densities(oversized), ["path"], "doc_id"
            )
            unsplit_buckets.append(oversized.filter("dense"))
            frontier = materialize_coalesced(
                oversized.filter("NOT dense")
                .groupBy("doc_id", "sketch")
                .agg(collect_list("path").alias("paths"))
            )
        small_bucket_cells = (
            reduce(DataFrame.union, small_buckets)
            .groupBy("path")
            .agg(sort_array(collect_list(struct("doc_id", "sketch"))).alias("members"))
            .select("members")
            .mapInArrow(
                self._compare_sketches, "cell bigint, doc_id bigint, leader bigint"
            )
        )
        cells = [
            small_bucket_cells,
            *(df.select("path", "doc_id", "leader") for df in unsplit_buckets),
        ]
        return materialize_coalesced(reduce(DataFrame.union, cells).distinct())

    def _split(self, frontier: DataFrame, levels: int) -> DataFrame:
        """Split buckets `levels` times and return their members, excluding singleton buckets."""

        def expand_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                path_counts = batch["paths"].value_lengths().to_numpy()
                for row_slice in slice_by_budget(
                    path_counts, int(_PATHS_PER_SLICE * self.threshold**levels)
                ):
                    chunk = batch[row_slice]
                    paths = chunk["paths"].flatten().to_numpy().view(np.uint64)
                    rows = np.repeat(np.arange(len(chunk)), path_counts[row_slice])
                    sketches = _as_matrix(chunk["sketch"])
                    for _ in range(levels):
                        rows, paths = self.children(sketches, rows, paths)
                    doc_ids = chunk["doc_id"].take(rows)
                    yield pa.record_batch(
                        {"path": paths.view(np.int64), "doc_id": doc_ids}
                    )

        assignments = frontier.mapInArrow(expand_paths, "path bigint, doc_id bigint")
        buckets = assignments.groupBy("path").agg(
            count("*").alias("size"), F.min("doc_id").alias("leader")
        )
        # Materializing the buckets makes both join sides plain shuffles, so adaptive query
        # execution can split a skewed path across tasks.
        members = assignments.join(
            materialize_coalesced(buckets.filter("size > 1")).hint("merge"), "path"
        )
        return materialize_coalesced(
            members.join(frontier.select("doc_id", "sketch").hint("merge"), "doc_id")
        )

    def children(
        self, sketches: np.ndarray, rows: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each row's path by one level. The sampled positions depend only on the path."""
        child_counts = (1 / self.threshold + (paths >> 40) / 2**24).astype(np.int64)
        branches = concat_ranges(np.ones_like(child_counts), child_counts).view(
            np.uint64
        )
        rows = np.repeat(rows, child_counts)
        hashes = mix64(np.repeat(paths, child_counts) + branches * GOLDEN_RATIO_64)
        return rows, mix64(
            hashes + sketches[rows, (hashes % SKETCH_SIZE).view(np.int64)]
        )

    def _densities(self, oversized: DataFrame) -> DataFrame:
        """Estimate whether each bucket is `dense` from a small random sample of its sketches."""

        @arrow_udf("double")
        def mean_agreement(samples: pa.Array) -> pa.Array:
            sketches = _as_matrix(samples.flatten()).reshape(
                -1, _DENSITY_SAMPLE, SKETCH_SIZE
            )
            return pa.array(
                (sketches == np.roll(sketches, 1, axis=1)).mean(axis=(1, 2))
            )

        sample_keys = [
            xxhash64("path", "doc_id", lit(seed)) for seed in range(_DENSITY_SAMPLE)
        ]
        sample = array(*(min_by("sketch", key) for key in sample_keys))
        is_dense = mean_agreement("sample") >= DENSE_SHARE * self.threshold
        samples = oversized.groupBy("path").agg(sample.alias("sample"))
        return materialize_coalesced(samples.select("path", is_dense.alias("dense")))

    def _compare_sketches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare all sketch pairs in each small bucket and emit connected components as cells."""
        for batch in batches:
            bucket_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for bucket_slice in slice_by_budget(bucket_sizes**2, 64 * _PAIRS_PER_SLICE):
                doc_ids, sketches = batch["members"][bucket_slice].flatten().flatten()
                doc_ids = doc_ids.to_numpy()
                roots = connected_components(
                    len(doc_ids),
                    *self._agreeing(_as_matrix(sketches), bucket_sizes[bucket_slice]),
                )
                # Hash the members into the cell id so cells found by several runs deduplicate.
                cell_ids = np.zeros(len(doc_ids), np.uint64)
                np.add.at(
                    cell_ids, roots, mix64(doc_ids.view(np.uint64) + GOLDEN_RATIO_64)
                )
                cells = {
                    "cell": cell_ids.view(np.int64)[roots],
                    "doc_id": doc_ids,
                    "leader": doc_ids[roots],
                }
                yield pa.record_batch(cells).filter(np.bincount(roots)[roots] > 1)

    def _agreeing(self, sketches: np.ndarray, bucket_sizes: np.ndarray) -> np.ndarray:
        """Return the row pairs in each contiguous bucket whose sketches reach `min_agreement`."""
        rows = np.arange(len(sketches))
        pair_counts = (
            np.repeat(sizes_to_offsets(bucket_sizes)[1:], bucket_sizes) - rows - 1
        )
        pairs = []
        for row_slice in slice_by_budget(pair_counts, _PAIRS_PER_SLICE):
            left = np.repeat(rows[row_slice], pair_counts[row_slice])
            right = concat_ranges(rows[row_slice] + 1, pair_counts[row_slice])
            token_matches = sketches.take(left, axis=0) == sketches.take(right, axis=0)
            is_candidate = (
                np.bitwise_count(token_matches.view(np.uint64)).sum(axis=1)
                >= self.min_agreement
            )
            pairs.append(np.stack([left[is_candidate], right[is_candidate]]))
        return np.concatenate(pairs, axis=1)


def _as_matrix(sketches: pa.Array) -> np.ndarray:
    packed = sketches.cast(pa.binary(2 * SKETCH_SIZE))
    tokens = np.frombuffer(packed.buffers()[1], np.uint16)[
        packed.offset * SKETCH_SIZE :
    ]
    return tokens[: len(packed) * SKETCH_SIZE].reshape(-1, SKETCH_SIZE)
