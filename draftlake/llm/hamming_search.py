"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into segments, each with its own hash table. Two codes that are close overall must
be very close in at least one segment, so probing at increasing radii finds nearby codes first.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    count,
    explode,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    rpad,
    sequence,
    transform,
    unhex,
    when,
)

from draftlake.llm.arrays import sizes_to_offsets, concat_ranges, runs, slice_by_budget
from draftlake.plans.ranking import top_per_group
from draftlake.plans.workspace import materialize

SEGMENT_BITS = 16
SEGMENT_VALUES = 2**SEGMENT_BITS
# The first round probes every segment at radii 0, 1 and 2.
FIRST_SEGMENT_RADII = 3
_BATCH = 2**19
# Each neighbour is bit-packed into an integer that sorts by query, distance, then index position.
_PLACE_BITS, _DISTANCE_BITS = 24, 16
_QUERY_SHIFT = _PLACE_BITS + _DISTANCE_BITS


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as a binary code with one bit per element, set if the element is positive.

    Returns null for a null vector. Null and NaN elements map to 0. Codes are zero-padded to whole
    bytes.
    """
    bits = transform(vector, lambda x: when((x > 0) & ~isnan(x), "1").otherwise("0"))
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_bytes = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return unhex(array_join(hex_bytes, ""))


def nearest_codes(
    queries: DataFrame,
    codes: DataFrame,
    k: int = 10,
    shard_rows: int = 2**20,
    block_rows: int = 2**16,
) -> DataFrame:
    """Return each query's `k` nearest codes by Hamming distance as (query_id, rank, id, distance).

    Both inputs have columns `id` (integer) and `code` (binary). Ties are broken by id, and a query
    that also appears in `codes` matches itself. Rows with a null id or a null or empty code are
    dropped, duplicate rows count once, and shorter codes are zero-padded. If there are fewer than
    `k` codes, all are returned. An id with multiple codes is ranked by its nearest one.

    Each task indexes a shard of about `shard_rows` codes and processes a block of about
    `block_rows` queries. Shards are hash-partitioned by id, so frequent codes cannot cause skew. A
    shard's local k-th neighbour may be much farther than the global one, so all shards stop at the
    same radius. The radius doubles each round for queries with fewer than `k` results within it.
    """
    queries, codes = materialize(_select_valid_codes(queries)), _select_valid_codes(
        codes
    )
    # Among identical codes, only the k smallest ids can appear in any result.
    codes = materialize(top_per_group(codes, ["code"], ["id"], k).drop("place"))
    (query_count, query_bytes), (code_count, code_bytes) = (
        df.agg(count("*"), F.max(length("code"))).first() for df in (queries, codes)
    )
    num_bits = 64 * math.ceil(max(query_bytes or 1, code_bytes or 1) / 8)
    num_shards = max(math.ceil(code_count / shard_rows), 1)
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    results = []
    radius = FIRST_SEGMENT_RADII * num_bits // SEGMENT_BITS - 1
    while not results or query_count:
        num_blocks = max(
            math.ceil(query_count / block_rows), math.ceil(parallelism / num_shards)
        )
        candidates = _search_shards(
            queries, codes, (num_blocks, num_shards), num_bits, k, radius
        )
        ranked = materialize(
            top_per_group(candidates, ["query_id"], ["distance", "id"], k, "rank")
        )
        if radius >= num_bits:
            results.append(ranked)
            break
        completed_queries = ranked.filter(col("rank") == k).select("query_id")
        results.append(ranked.join(completed_queries, "query_id", "left_semi"))
        queries = materialize(
            queries.join(completed_queries.toDF("id"), "id", "left_anti")
        )
        query_count = queries.count()
        radius = 2 * radius + 1
    return reduce(DataFrame.union, results).select("query_id", "rank", "id", "distance")


def _search_shards(
    queries: DataFrame,
    codes: DataFrame,
    grid_shape: tuple[int, int],
    num_bits: int,
    k: int,
    radius: int,
) -> DataFrame:
    """Return the `k` nearest codes within `radius` for each query and shard."""

    def search_shard(rows: pa.Table) -> pa.Table:
        is_query = rows["asks"].to_numpy()
        query_rows = rows.filter(is_query)
        code_rows = rows.filter(~is_query).sort_by("id")
        ids = code_rows["id"].to_numpy()
        # Over-fetch, since an id with multiple codes can fill several slots before deduplication.
        fetch_count = k + len(ids) - len(runs(ids)[0])
        index = MultiIndex(_as_words(code_rows["code"], num_bits))
        distances, positions = index.search(
            _as_words(query_rows["code"], num_bits), fetch_count, radius
        )
        within_radius = distances <= radius
        matches = {
            "query_id": np.repeat(
                query_rows["id"].to_numpy(), within_radius.sum(axis=1)
            ),
            "id": ids[positions[within_radius]],
            "distance": distances[within_radius].astype(np.int32),
        }
        return _deduplicate_neighbors(pa.table(matches))

    def replicate_to_tasks(
        df: DataFrame, is_query: bool, task_ids: Column
    ) -> DataFrame:
        return df.select(
            "id", "code", lit(is_query).alias("asks"), explode(task_ids).alias("task")
        )

    num_blocks, num_shards = grid_shape
    block = pmod(F.hash("id"), num_blocks)
    shard_start = pmod(F.hash("id"), num_shards) * num_blocks
    return (
        replicate_to_tasks(
            queries,
            True,
            sequence(block, lit(num_shards * num_blocks - 1), lit(num_blocks)),
        )
        .union(
            replicate_to_tasks(
                codes, False, sequence(shard_start, shard_start + num_blocks - 1)
            )
        )
        .repartitionById(num_shards * num_blocks, "task")
        .groupBy("task")
        .applyInArrow(search_shard, "query_id bigint, id bigint, distance int")
    )


class MultiIndex:
    """Index of codes (rows of 64-bit words) with a value-to-rows table per 16-bit segment."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._tables = [
            (
                np.argsort(values, kind="stable"),
                sizes_to_offsets(np.bincount(values, None, SEGMENT_VALUES)),
            )
            for values in codes.view(np.uint16).T
        ]

    def search(
        self, queries: np.ndarray, k: int, max_distance: float = math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and positions of each query's `k` nearest codes.

        Ties are broken by position. With `m` segments, step `r` increases the radius of segment
        `r mod m` to `r div m`. Any code not yet seen exceeds the radius in every segment, so its
        total distance exceeds `r`. A query is therefore complete once its k-th distance is at most
        `r`. Results beyond `max_distance` are not guaranteed to be the nearest.
        """
        k = min(k, len(self._codes))
        num_bits = 64 * self._codes.shape[1]
        top_k = np.tile((num_bits + 1) << _PLACE_BITS | np.arange(k), (len(queries), 1))
        popcounts = np.bitwise_count(np.arange(SEGMENT_VALUES))
        pending = np.arange(len(queries) if k else 0)
        step = 0
        while len(pending) and step <= max_distance:
            radius, segment = divmod(step, len(self._tables))
            flip_masks = np.flatnonzero(popcounts == radius)
            for query_indices, positions in self._candidates(
                queries, pending, segment, flip_masks
            ):
                word_distances = np.bitwise_count(
                    self._codes[positions] ^ queries[query_indices]
                )
                candidates = (
                    word_distances.sum(axis=1, dtype=np.int64) << _PLACE_BITS
                    | positions
                )
                _update_top_k(top_k, query_indices, candidates)
            pending = pending[top_k[pending, -1] >> _PLACE_BITS > step]
            step += 1
        return np.divmod(top_k, 2**_PLACE_BITS)

    def _candidates(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        segment: int,
        flip_masks: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, code) pairs whose segment XOR is in `flip_masks`."""
        positions, offsets = self._tables[segment]
        for query_slice in slice_by_budget(
            np.full(len(query_indices), len(flip_masks)), _BATCH
        ):
            probes = (
                queries.view(np.uint16)[query_indices[query_slice], segment, None]
                ^ flip_masks
            ).ravel()
            starts = offsets[probes]
            probe_queries = np.repeat(query_indices[query_slice], len(flip_masks))
            sizes = offsets[probes + 1] - starts
            for probe_slice in slice_by_budget(sizes, _BATCH):
                entries = concat_ranges(starts[probe_slice], sizes[probe_slice])
                yield np.repeat(
                    probe_queries[probe_slice], sizes[probe_slice]
                ), positions[entries]


def _update_top_k(
    top_k: np.ndarray, query_indices: np.ndarray, candidates: np.ndarray
) -> None:
    is_closer = candidates < top_k[query_indices, -1]
    updated_queries = np.unique(query_indices[is_closer])
    existing = updated_queries[:, None] << _QUERY_SHIFT | top_k[updated_queries]
    merged = np.sort(
        np.append(
            existing, query_indices[is_closer] << _QUERY_SHIFT | candidates[is_closer]
        )
    )
    merged = merged[runs(merged)[0]]
    starts = np.searchsorted(merged, updated_queries << _QUERY_SHIFT)
    top_k[updated_queries] = (
        merged[starts[:, None] + np.arange(top_k.shape[1])] % 2**_QUERY_SHIFT
    )


def _select_valid_codes(df: DataFrame) -> DataFrame:
    codes = df.select(col("id").cast("bigint"), "code")
    return codes.filter("id IS NOT NULL AND length(code) > 0").distinct()


def _as_words(codes: pa.ChunkedArray, num_bits: int) -> np.ndarray:
    buffer = b"".join(code.ljust(num_bits // 8, b"\0") for code in codes.to_pylist())
    return np.frombuffer(buffer, np.uint64).reshape(-1, num_bits // 64)


def _deduplicate_neighbors(matches: pa.Table) -> pa.Table:
    nearest = matches.group_by(["query_id", "id"], use_threads=False).aggregate(
        [("distance", "min")]
    )
    return nearest.rename_columns({"distance_min": "distance"})
