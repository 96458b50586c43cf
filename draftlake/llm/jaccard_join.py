"""Self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated to one representative. The Chosen Path search
groups representatives into candidate cells. Candidates are then partitioned into blocks of bounded
size, and each pair of blocks that share a cell is compared exactly in a single task. Every document
pair belongs to one block pair, so links can be counted without materializing them.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from draftlake.llm.arrays import connected_components
from draftlake.llm.chosen_path import ChosenPath
from draftlake.llm.components import find_component_roots
from draftlake.llm.decisions import join_decisions
from draftlake.llm.memory import limit_text_batches, release_freed_memory
from draftlake.llm.shingles import ShingleSets
from draftlake.llm.staging import materialize_coalesced
from draftlake.llm.text import text_slices
from draftlake.plans.joins import lookup_join
from draftlake.session import get_shuffle_partitions

BLOCK_BYTES = 6 * 1024 * 1024
# Per-document overhead added to the text size; this bounds a block pair's similarity matrix.
_ROW_BYTES = 4096
# Smaller blocks would cost more in text replication than they gain in load balancing.
_MIN_BLOCK_ROWS = 128

# Takes the left and right tables, the row indices of the linked pairs, and their similarities.
_LinkSummarizer = Callable[
    [pa.Table, pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table
]


class JaccardJoin:
    """Similarity join that links `docs` (doc_id, text) at or above the search threshold.

    Words are case-insensitive sequences of letters and digits. Every link is verified on the full
    texts, so there are no false positives, and the search's recall bounds the false-negative rate.
    A text with fewer than `shingle_words` words matches only the same words, and a text with no
    words matches only identical text. Null text is treated as empty. Rows with a null id are
    dropped, and rows that share an id count as one document, represented by one of their texts.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        search: ChosenPath = ChosenPath(),
        block_bytes: int = BLOCK_BYTES,
    ):
        limit_text_batches()
        self._shingle_words = shingle_words
        self._threshold = search.threshold
        self._texts = docs.filter(isnotnull("doc_id")).select(
            col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
        )
        self._signatures = materialize_coalesced(
            _signatures(self._texts, shingle_words)
        )
        representative = F.min(struct("doc_id", "text_hash", "bytes", "sketch"))
        self._sets = materialize_coalesced(
            self._signatures.groupBy("digest")
            .agg(representative.alias("first"), count("*").alias("copies"))
            .select("digest", "copies", "first.*")
        )
        self._cells = search.candidate_cells(self._sets)
        self._blocks = materialize_coalesced(
            _blocks(self._cells, self._sets, block_bytes)
        )

    def classes(self) -> DataFrame:
        """Return one row per document with doc_id, class_id and n_links.

        `class_id` is the minimum id in the document's connected component. `n_links` is the number
        of other documents directly similar to it, including exact duplicates.
        """
        link_counts = materialize_coalesced(
            self._verify(_count_links, "node bigint, root bigint, links bigint")
        )
        roots = find_component_roots(
            link_counts.select("node", "root").filter("root < node")
        )
        duplicate_counts = self._sets.filter("copies > 1").selectExpr(
            "doc_id AS node", "copies - 1 AS links"
        )
        classes_by_digest = materialize_coalesced(
            link_counts.select("node", "links")
            .union(duplicate_counts)
            .unionByName(roots, allowMissingColumns=True)
            .groupBy(col("node").alias("doc_id"))
            .agg(
                F.min(least("root", "node")).alias("root"),
                F.sum("links").alias("links"),
            )
            .join(self._sets.select("doc_id", "digest").hint("merge"), "doc_id")
            .drop("doc_id")
        )
        return self._for_each_copy(classes_by_digest).selectExpr(
            "doc_id",
            "coalesce(root, doc_id) AS class_id",
            "coalesce(links, 0) AS n_links",
        )

    def pairs(self) -> DataFrame:
        """Return linked pairs of representatives (left_id < right_id) with their similarity."""
        return self._verify(
            _list_links, "left_id bigint, right_id bigint, similarity double"
        )

    def membership(self) -> DataFrame:
        """Map each doc_id to its representative_id, the minimum id with the same shingle set."""
        representatives = self._sets.filter("copies > 1").selectExpr(
            "digest", "doc_id AS first"
        )
        return self._for_each_copy(representatives).selectExpr(
            "doc_id", "coalesce(first, doc_id) AS representative_id"
        )

    def _for_each_copy(self, by_digest: DataFrame) -> DataFrame:
        documents = self._signatures.select("doc_id", "digest")
        return lookup_join(documents, by_digest, ["digest"], "doc_id", "left")

    def _verify(self, summarize: _LinkSummarizer, schema: str) -> DataFrame:
        """Compare the texts of each pair of blocks that share a cell, and summarize the links."""
        shingle_words = self._shingle_words
        threshold = self._threshold

        def compare_blocks(rows: pa.Table) -> pa.Table:
            if len(rows) > _MIN_BLOCK_ROWS:
                release_freed_memory()
            rows = rows.take(np.unique(rows["doc_id"].to_numpy(), return_index=True)[1])
            is_left = rows["block"].to_numpy() == rows["low"].to_numpy()
            sides = (
                [rows]
                if is_left.all()
                else [rows.filter(is_left), rows.filter(~is_left)]
            )
            sets = [
                ShingleSets.of(side["text"].combine_chunks(), shingle_words)
                for side in sides
            ]
            similarity = sets[0].jaccard(sets[-1])
            is_match = similarity >= threshold
            pairs = np.nonzero(np.triu(is_match, 1) if len(sides) == 1 else is_match)
            return summarize(sides[0], sides[-1], *pairs, similarity[pairs])

        assignments = self._cells.join(self._blocks.hint("merge"), "doc_id")
        cell_blocks = assignments.select("cell", "block").distinct()
        block_pairs = (
            cell_blocks.withColumnRenamed("block", "low")
            .join(cell_blocks.withColumnRenamed("block", "high").hint("merge"), "cell")
            .filter("low <= high")
            .select("low", "high")
            .distinct()
            .withColumn("block", explode(array_distinct(array("low", "high"))))
        )
        return (
            join_decisions(self._texts, self._blocks, ["doc_id", "text_hash"], "inner")
            .join(block_pairs.hint("merge"), "block")
            .groupBy("low", "high")
            .applyInArrow(compare_blocks, schema)
        )


def _signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per document with its shingle set's digest and sketch, and its byte size."""

    @arrow_udf("digest binary, sketch binary")
    def compute_signatures(text_batch: pa.Array) -> pa.Array:
        digests, sketches = [], []
        for row_slice in text_slices(text_batch):
            sets = ShingleSets.of(text_batch[row_slice], shingle_words)
            digests += sets.digests()
            sketches += [sketch.tobytes() for sketch in sets.sketches()]
        fields = [pa.array(values, pa.binary()) for values in (digests, sketches)]
        return pa.StructArray.from_arrays(fields, ["digest", "sketch"])

    text_bytes = coalesce(octet_length("text"), lit(0)).alias("bytes")
    row = struct("text_hash", text_bytes, compute_signatures("text").alias("signature"))
    return (
        texts.select("doc_id", row.alias("row"))
        .groupBy("doc_id")
        .agg(F.min("row").alias("row"))
        .select("doc_id", "row.text_hash", "row.bytes", "row.signature.*")
    )


def _blocks(cells: DataFrame, sets: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each candidate to one block by its minimum leader, salting oversized groups.

    Comparisons grow quadratically with group size. A group with a large share of all comparisons
    is split further, until its block pairs can occupy the same share of the tasks.
    """
    members = materialize_coalesced(
        cells.groupBy("doc_id")
        .agg(F.min("leader").alias("leader"))
        .join(
            sets.select("doc_id", "text_hash", "bytes", "copies").hint("merge"),
            "doc_id",
        )
    )
    group_bytes = F.sum(col("bytes") + _ROW_BYTES)
    group_size = col("size")
    groups = materialize_coalesced(
        members.groupBy("leader").agg(
            group_bytes.alias("weight"), count("*").alias("size")
        )
    )
    total_comparisons = groups.agg(F.sum(group_size**2)).first()[0] or 1
    blocks_per_row = math.sqrt(
        2 * get_shuffle_partitions(sets.sparkSession) / total_comparisons
    )
    num_blocks = greatest(
        col("weight") / block_bytes,
        group_size * min(blocks_per_row, 1 / _MIN_BLOCK_ROWS),
    )
    oversized_groups = groups.select("leader", ceil(num_blocks).alias("parts")).filter(
        "parts > 1"
    )
    block_id = xxhash64("leader", pmod(xxhash64("doc_id"), col("parts")))
    return lookup_join(members, oversized_groups, ["leader"], "doc_id", "left").select(
        "doc_id", "text_hash", "copies", block_id.alias("block")
    )


def _count_links(
    left: pa.Table, right: pa.Table, lefts, rights, _similarities
) -> pa.Table:
    """Return each linked document's link count and minimum connected id within this block pair."""
    rows = pa.concat_tables([left, right])
    doc_ids, first_indices, nodes = np.unique(
        rows["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = rows["copies"].to_numpy()[first_indices]
    lefts = nodes[lefts]
    rights = nodes[len(left) + rights]
    link_counts = np.bincount(lefts, copies[rights], len(doc_ids))
    link_counts += np.bincount(rights, copies[lefts], len(doc_ids))
    roots = doc_ids[connected_components(len(doc_ids), lefts, rights)]
    return pa.table(
        {"node": doc_ids, "root": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _list_links(
    left: pa.Table, right: pa.Table, lefts, rights, similarities
) -> pa.Table:
    pair_ids = np.sort(
        [left["doc_id"].to_numpy()[lefts], right["doc_id"].to_numpy()[rights]], axis=0
    )
    return pa.table(
        {"left_id": pair_ids[0], "right_id": pair_ids[1], "similarity": similarities}
    )
