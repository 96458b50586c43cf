"""Join decisions for a small subset of documents back to the corpus without a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from draftlake.plans.sizing import fits_broadcast, memory_budget
from draftlake.plans.workspace import materialize

BLOOM_BITS_PER_KEY = 32
# Size of the bitmaps built by Spark's bitmap_construct_agg.
_PAGE_BITS = 32_768


def join_decisions(
    docs: DataFrame, decisions: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe `inner`, `left` or `left_anti` join against a narrow, materialized table.

    The table is broadcast if it fits. Otherwise, a Bloom filter of its keys, capped by the memory
    budget, is broadcast instead, and only the documents that pass the filter are shuffled.
    """
    keyed_decisions = decisions.withColumn("decided", struct(*join_keys)).drop(
        *join_keys
    )
    doc_key = struct(
        *[
            docs[name].cast(decisions.schema[name].dataType).alias(name)
            for name in join_keys
        ]
    )

    def join_with_hint(df: DataFrame, hint: str) -> DataFrame:
        return df.join(
            keyed_decisions.hint(hint), doc_key == keyed_decisions["decided"], how
        ).drop(keyed_decisions["decided"])

    if fits_broadcast(decisions):
        return join_with_hint(docs, "broadcast")
    num_bits = min(
        BLOOM_BITS_PER_KEY * decisions.count(), 8 * memory_budget(docs.sparkSession)
    )
    num_pages = max(math.ceil(num_bits / _PAGE_BITS), 1)
    page, bit = _place(col("decided"), num_pages)
    bloom_filter = materialize(
        keyed_decisions.groupBy(page.alias("page")).agg(
            bitmap_construct_agg(bit).alias("bitmap")
        )
    )

    page, bit = _place(doc_key, num_pages)
    byte = substring(bloom_filter["bitmap"], shiftright(bit, 3) + 1, 1)
    is_set = bit_get(conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1
    might_match = (page == bloom_filter["page"]) & is_set
    joined_candidates = join_with_hint(
        docs.join(broadcast(bloom_filter), might_match, "left_semi"), "merge"
    )
    if how == "inner":
        return joined_candidates
    unmatched_docs = docs.join(broadcast(bloom_filter), might_match, "left_anti")
    return joined_candidates.unionByName(unmatched_docs, allowMissingColumns=True)


def _place(key: Column, num_pages: int) -> tuple[Column, Column]:
    return pmod(xxhash64(key), num_pages), pmod(F.hash(key), _PAGE_BITS)
