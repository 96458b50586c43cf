"""Pack tokenized pieces into fixed-length training sequences using hierarchical bin packing.

Each leaf of a tree packs a random partition of the pieces using best-fit decreasing. Nearly full
bins are finalized. The remaining bins are promoted as single items to the parent node, which
repacks the bins from all of its children. This repeats up to the root.
"""

import math
import os
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from draftlake.llm.tokenizing import tokenize_into_pieces
from draftlake.plans.workspace import materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"


@dataclass(frozen=True)
class Packer:
    """Pack items into bins of `capacity` tokens, finalizing each at a fill ratio of `full_share`.

    Each task packs at most roughly `node_items` items. To enforce this at every level, a node
    promotes only its emptiest `node_items / fan_in` bins, which gain most, and finalizes the rest.
    """

    capacity: int = 2048
    full_share: float = 0.995
    node_items: int = 32_768
    fan_in: int = 8

    def __post_init__(self):
        if self.capacity < 1 or not 2 <= self.fan_in <= self.node_items:
            raise ValueError(
                "capacity must be positive, and fan_in between 2 and node_items"
            )

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Pack rows by `length`, adding or replacing the `sequence_id` and `offset` columns.

        Offsets within a sequence start at 0 and leave no gaps. All rows are preserved, and
        duplicates are packed independently. Rows whose length is null, non-positive or over
        capacity get nulls in both columns. All columns are shuffled, so drop any large, unneeded
        columns first.
        """
        row = struct("*")
        items = materialize(
            pieces.select(
                row.alias("row"),
                xxhash64(row).alias("item"),
                col("length").cast("long"),
            )
        )
        num_leaves = max(math.ceil(items.count() / self.node_items), 1)
        # A row's checkpoint position is stable across task retries and distinguishes duplicates.
        row_id = monotonically_increasing_id()
        node = pmod(xxhash64(row_id), num_leaves).cast("int")
        packed = self._pack_level(items.withColumn("node", node), num_leaves, 0)
        row = col("row").withField("sequence_id", col("bin"))
        return packed.select(
            row.withField("offset", col("offset")).alias("row")
        ).select("row.*")

    def _pack_level(
        self, items: DataFrame, num_nodes: int, node_offset: int
    ) -> DataFrame:
        """Recursively assign each item (node, item, length) its final `bin` and `offset`."""

        def pack_node(table: pa.Table) -> pa.Table:
            table = table.sort_by([("length", "descending"), ("item", "ascending")])
            lengths = table["length"].fill_null(0).to_numpy()
            fits = (lengths > 0) & (lengths <= self.capacity)
            bins, offsets, residues = np.zeros((3, len(table)), np.int64)
            bins[fits], offsets[fits] = best_fit(lengths[fits].tolist(), self.capacity)
            residues[fits] = self._residues(bins[fits], lengths[fits]) * (
                offsets[fits] == 0
            )
            bins += (node_offset + table["node"][0].as_py()) << 32
            return (
                table.append_column("bin", pa.array(bins, mask=~fits))
                .append_column("offset", pa.array(offsets, mask=~fits))
                .append_column("residue", pa.array(residues))
            )

        added_fields = StructType.fromDDL("bin bigint, offset bigint, residue bigint")
        packed = materialize(
            items.repartitionById(num_nodes, "node")
            .groupBy("node")
            .applyInArrow(pack_node, StructType([*items.schema, *added_fields]))
        )
        if num_nodes == 1:
            return packed
        promoted_bins = packed.filter("residue > 0").selectExpr(
            f"int(node div {self.fan_in}) AS node", "bin AS item", "residue AS length"
        )
        merged = self._pack_level(
            promoted_bins, math.ceil(num_nodes / self.fan_in), node_offset + num_nodes
        )
        bin_mapping = merged.selectExpr(
            "item AS bin", "bin AS new_bin", "offset AS shift"
        )
        return (
            packed.join(bin_mapping.hint("merge"), "bin", "left")
            .withColumn("bin", coalesce("new_bin", "bin"))
            .withColumn("offset", col("offset") + coalesce("shift", lit(0)))
            .drop("new_bin", "shift")
        )

    def _residues(self, bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the token count of each item's bin if it is promoted, or 0 if it is finalized."""
        loads = np.bincount(bins, lengths).astype(np.int64)
        loads[np.argsort(loads, kind="stable")[self.node_items // self.fan_in :]] = 0
        return np.where(loads < self.full_share * self.capacity, loads, 0)[bins]


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in. Return bin IDs and offsets."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    num_bins = 0
    bins, offsets = [], []
    for length in lengths:
        index = bisect_left(free_sizes, length)
        if index == len(free_sizes):
            bin_id = num_bins
            free_size = capacity
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[index]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if remaining := free_size - length:
            if not bins_by_free_size[remaining]:
                insort(free_sizes, remaining)
            bins_by_free_size[remaining].append(bin_id)
    return bins, offsets


def plan_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize and pack `docs`, returning each piece's position with `ids_crc32` instead of `ids`.

    Token IDs are never shuffled. The default tokenizer is loaded from the directory set in the
    TOKENIZER_DIR environment variable.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path, capacity, eos_token_id)
    return Packer(capacity).pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence. The input must include `ids`.

    Returns sequence_id, length, ids, and the ordered `doc_ids` and `offsets` of the pieces,
    which a trainer can use to mask attention across documents.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
