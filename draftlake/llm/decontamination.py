"""Detect benchmark contamination by exact and approximate text matching."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from draftlake.llm.memory import limit_text_batches
from draftlake.llm.qgram_filter import MatchRule, PassageIndex
from draftlake.llm.shipping import broadcast_model
from draftlake.llm.text import chunks
from draftlake.plans.workspace import materialize

BLOCK_BYTES = 2 * 1024 * 1024
_CHUNK_BYTES = 1024 * 1024
_MATCH_SCHEMA = """doc_id bigint, item_id bigint, passage bigint, letters bigint, edits bigint,
    start bigint, end bigint"""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per benchmark match in each of `docs` (doc_id, text).

    `benchmark` has columns item_id and text. `rule` defines how items are split into passages and
    compared. A match is a chain of overlapping passages, each at its best occurrence (the earliest
    on ties). Output columns are doc_id, item_id, passage (the chain's zero-based letter offset in
    the item), letters (the number covered), edits (the edit distance of its closest passage), and
    start and end (code point offsets, end exclusive). The edit tolerance can extend a partial
    match by a few letters at either end. Null and empty texts never match, and null ids are
    preserved. Duplicate documents produce duplicate rows, while duplicate items count once.

    The corpus is never shuffled. The benchmark is split by size into blocks of about
    `block_bytes`, which are broadcast one at a time. Each block requires one scan of the corpus.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    items = benchmark.select(col("item_id").cast("bigint"), "text").filter("text != ''")
    items = materialize(items.distinct())
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_col = pmod(xxhash64("item_id", "text"), num_blocks)
    block_matches = [
        _search_block(
            docs, _BenchmarkBlock(items.filter(block_col == block_id).toArrow(), rule)
        )
        for block_id in range(num_blocks)
    ]
    return reduce(DataFrame.union, block_matches)


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A broadcast block of benchmark items, indexed once per worker."""

    items: pa.Table
    rule: MatchRule

    @cached_property
    def index(self) -> PassageIndex:
        return PassageIndex(self.items["text"].combine_chunks(), self.rule)


def _search_block(docs: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    limit_text_batches()
    broadcast_block = broadcast_model(block)

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_block.value.items["item_id"].combine_chunks()
        for chunk in chunks(batches, _CHUNK_BYTES):
            matches = broadcast_block.value.index.search(chunk["text"])
            doc_ids = chunk["doc_id"].take(matches.pop("row"))
            item_indices = matches.pop("item")
            yield pa.record_batch(
                {"doc_id": doc_ids, "item_id": item_ids.take(item_indices), **matches}
            )

    leaks = materialize(docs.mapInArrow(find_passages, _MATCH_SCHEMA))
    broadcast_block.unpersist()
    return leaks
