"""The stage of line deduplication that finds repeated passages starting or ending mid-line.

Whole-line hashes cannot detect these passages, so the same winnowing is applied to word hashes:

1. Each window of `length` words selects its minimum hash as a seed. The words starting at the seed
   form its fingerprint, and all the windows that select it form its context.
2. Seeds are grouped by fingerprint, and those with a unique fingerprint are dropped.
3. The remaining seeds are extended in both directions. A context that duplicates an earlier one is
   a single match, so exact copies and the interior of long passages cost one row per seed. Windows
   are matched individually to their first occurrence only if a fingerprint has distinct contexts.

The result is equivalent to matching every window, but unique text costs only its seeds.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_position,
    array_remove,
    arrays_zip,
    bit_get,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    contains,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    rank,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from draftlake.llm.decisions import join_decisions
from draftlake.llm.routing import with_salted_key
from draftlake.llm.staging import materialize_coalesced, stored
from draftlake.plans.joins import SALT_BUCKETS

TEXT_KEY = ["doc_id", "text_hash"]
_SPAN_COLUMNS = [*TEXT_KEY, "start", "last_start"]
# Maximum keys per task for a shuffle hash join. Above this, use a sort-merge join, which can spill.
HASHED_KEYS_PER_TASK = 1_000_000
# Whitespace characters other than space and newline.
_RARE_WHITESPACE = "\t\v\f\r"


def find_repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """Find every sequence of `length` words in `docs` (doc_id, text) that also occurs earlier.

    Earlier means in a document with a smaller id, or at an earlier word of the same document.
    Words are split on whitespace, regardless of its kind or amount. Adjacent or overlapping spans
    are merged. Returns doc_id, text_hash, first_word and last_word (0-based, inclusive). Rows with
    a null text or id are skipped, and duplicate rows do not produce duplicate spans.
    """
    if length < 2:
        raise ValueError("a passage must have at least 2 words")
    params = _WinnowingParams(length)
    texts = (
        docs.select("doc_id", "text").dropna().withColumn("text_hash", xxhash64("text"))
    )
    contexts = stored(_find_shared_contexts(stored(_select_seeds(texts, params))))
    windows = _find_duplicate_windows(
        _context_words(texts, contexts.filter("NOT repeated"), params), params
    )
    matches = contexts.filter("repeated").select(*_SPAN_COLUMNS).union(windows)
    return _merge_spans(matches, params)


def contains_bytes(text: Column, substring: str) -> Column:
    """Check whether `text` contains `substring`. Spark searches binary faster than strings."""
    return contains(text.cast("binary"), lit(substring.encode()))


class _WinnowingParams(NamedTuple):
    length: int

    @property
    def fingerprint_words(self) -> int:
        return max(self.length // 4, 1)

    @property
    def choices(self) -> int:
        """Number of start positions at which a fingerprint fits entirely within a window."""
        return self.length - self.fingerprint_words + 1

    @property
    def stride(self) -> int:
        """Number of consecutive windows that reuse one minimum over their shared words."""
        return max(self.choices // 3, 1)


def _with_word_hashes(texts: DataFrame) -> DataFrame:
    """Replace `text` with hashed `words`. Splitting on a space is much faster than on a regex."""
    text = col("text")
    has_rare_whitespace = reduce(
        or_, (contains_bytes(text, char) for char in _RARE_WHITESPACE)
    )
    normalized = when(
        has_rare_whitespace, regexp_replace(text, r"[\t-\r]", " ")
    ).otherwise(concat_ws(" ", split(text, "\n")))
    hashes = transform(split(normalized, " "), lambda word: xxhash64(word))
    return texts.withColumn("words", array_remove(hashes, xxhash64(lit("")))).drop(
        "text"
    )


def _candidate_windows(hashed_texts: DataFrame, params: _WinnowingParams) -> DataFrame:
    """Return a row per window (1-based `start`) whose seed may differ from the previous window's.

    The seed changes if the outgoing or incoming hash is smaller than all the retained ones. Few
    hashes pass that test against `core`, the minimum over the words retained for a whole stride, so
    few windows are scanned.

    In a long run of one repeated word, every window selects a new seed but equals the previous
    window. The first window of such a stride also represents its `copies`.
    """
    first = col("first")
    start = col("start")
    core_min = col("core")
    num_windows = size("words") - (params.length - 1)
    last = first + (params.stride - 1)
    stride_starts = when(
        num_windows > 0, sequence(lit(1), num_windows, lit(params.stride))
    )
    other_words = array_remove(
        F.slice("words", first - 1, params.length + params.stride), core_min
    )
    is_single_word_run = when(
        get("words", first - 2) == core_min, size(other_words) == 0
    )
    starts = sequence(first, least(last, num_windows) - col("copies"), lit(1))
    outgoing = get("words", start - 2)
    incoming = get("words", start + (params.choices - 2))
    return (
        hashed_texts.withColumn("first", explode(stride_starts))
        .withColumn(
            "core", array_min(F.slice("words", last, params.choices - params.stride))
        )
        .withColumn(
            "copies",
            when(is_single_word_run, least(last, num_windows) - first).otherwise(0),
        )
        .withColumn("start", explode(starts))
        # Ties go to the leftmost hash, so the comparison with the outgoing word is inclusive.
        .filter((start == 1) | (outgoing <= core_min) | (incoming < core_min))
    )


def _with_seed(
    windows: DataFrame, start: Column, params: _WinnowingParams
) -> DataFrame:
    """Add the `seed`, its `offset` and its `fingerprint` for the window at `start` in `words`."""
    fingerprint = F.slice("words", start + col("offset"), params.fingerprint_words)
    return (
        windows.withColumn("choices", F.slice("words", start, params.choices))
        .withColumn("seed", array_min("choices"))
        .withColumn("offset", array_position("choices", col("seed")).cast("int") - 1)
        .withColumn("fingerprint", xxhash64(fingerprint))
    )


def _select_seeds(texts: DataFrame, params: _WinnowingParams) -> DataFrame:
    """Return each seed's fingerprint and context (windows `start` to `last_start`, 1-based).

    A seed stays selected until it leaves the window or a smaller hash enters, so every window
    belongs to exactly one context. No higher-order function follows the explodes, so the steps fuse
    into one loop that never copies `words`.
    """
    start, seed, offset, max_extension, extension = map(
        col, ["start", "seed", "offset", "most", "more"]
    )

    def seed_remains_min(extra_windows: Column) -> Column:
        incoming = F.slice("words", start + params.choices, extra_windows)
        return coalesce(array_min(incoming) >= seed, lit(True))

    is_new_seed = (
        (start == 1)
        | (get("words", start - 2) <= seed)
        | (offset == params.choices - 1)
    )
    remaining_windows = size("words") - start - (params.length - 1)
    extensions = sequence(
        when(seed_remains_min(max_extension), max_extension).otherwise(0),
        max_extension,
        lit(1),
    )
    next_is_smaller = get("words", start + extension + (params.choices - 1)) < seed
    return (
        _with_seed(_candidate_windows(_with_word_hashes(texts), params), start, params)
        .withColumn("most", least(offset + col("copies"), remaining_windows))
        .withColumn("more", explode(when(is_new_seed, extensions)))
        .filter((extension == max_extension) | next_is_smaller)
        .filter(seed_remains_min(extension))
        .select(
            *TEXT_KEY,
            "start",
            (start + extension).alias("last_start"),
            "fingerprint",
            xxhash64(F.slice("words", start, params.length + extension)).alias(
                "context"
            ),
        )
    )


def _has_earlier_duplicate(*key_cols: str) -> Column:
    """Check whether a row with the same key occurs at an earlier position."""
    return rank().over(Window.partitionBy(*key_cols).orderBy("doc_id", "start")) > 1


def _find_shared_contexts(seeds: DataFrame) -> DataFrame:
    """Return contexts that are exact duplicates (`repeated`) or may share some windows.

    A salted (`scattered`) fingerprint is split across groups, so none of its contexts is pruned.
    """
    route_window = Window.partitionBy("route")
    has_distinct_contexts = F.min("context").over(route_window) < F.max("context").over(
        route_window
    )
    return (
        with_salted_key(seeds, "fingerprint", "doc_id", "start")
        .withColumns(
            {
                "positions": count("*").over(route_window),
                "varies": has_distinct_contexts,
            }
        )
        .filter("positions > 1 OR scattered")
        .withColumn("repeated", _has_earlier_duplicate("context", "route"))
        .filter("repeated OR varies OR scattered")
        .select(*_SPAN_COLUMNS, "repeated", "scattered")
    )


def _context_words(
    texts: DataFrame, contexts: DataFrame, params: _WinnowingParams
) -> DataFrame:
    """Return each context's `start`, `scattered` flag and word hashes (`words`)."""
    start, packed = col("start"), col("packed")
    # Pack each context into one integer, which aggregates several times faster than a struct.
    context = start * 2**32 + col("scattered").cast("int") * 2**31 + col("last_start")
    packed_contexts = contexts.select(*TEXT_KEY, context.alias("packed"))
    contexts_by_text = materialize_coalesced(
        _aggregate_by_text(packed_contexts, collect_set(packed).alias("contexts"))
    )
    words = F.slice(
        "words", start, (packed % 2**31).cast("int") - start + params.length
    )
    return (
        _with_word_hashes(join_decisions(texts, contexts_by_text, TEXT_KEY, "inner"))
        .withColumn("packed", explode("contexts"))
        .withColumn("start", shiftright(packed, 32).cast("int"))
        .withColumn("scattered", bit_get(packed, lit(31)) == 1)
        .select(*TEXT_KEY, "start", "scattered", words.alias("words"))
    )


def _find_duplicate_windows(contexts: DataFrame, params: _WinnowingParams) -> DataFrame:
    """Return the windows in `contexts` that duplicate an earlier window, one span per window.

    Identical windows share a fingerprint, so contexts are shuffled whole and exploded only once
    they are co-located. Only windows with salted fingerprints are then shuffled individually.
    """
    partition_key = when(col("scattered"), xxhash64("words")).otherwise(
        col("fingerprint")
    )
    window_offsets = sequence(lit(0), size("words") - params.length)
    windows = stored(
        _with_seed(contexts, lit(1), params)
        .select(*contexts.columns, partition_key.alias("route"))
        .repartition("route")
        .withColumn("step", explode(window_offsets))
        .withColumn("hash", xxhash64(F.slice("words", col("step") + 1, params.length)))
        .withColumn("start", col("start") + col("step"))
        .withColumn("repeated", _has_earlier_duplicate("hash", "route"))
        .filter("repeated OR scattered")
        .select(*TEXT_KEY, "start", "hash", "repeated")
    )
    cross_route_duplicates = _with_duplicate_info(
        windows.filter("NOT repeated"), "hash"
    ).filter("coalesce(shared.first < doc_id OR shared.first_start < start, false)")
    duplicates = windows.filter("repeated").union(cross_route_duplicates.drop("shared"))
    return duplicates.select(*TEXT_KEY, "start", col("start").alias("last_start"))


def _aggregate_by_text(df: DataFrame, *aggs: Column) -> DataFrame:
    """Repartition and aggregate by text. Hash-keyed joins leave little to combine map-side."""
    return df.repartition(*TEXT_KEY).groupBy(*TEXT_KEY).agg(*aggs)


def _encode_positions(df: DataFrame) -> tuple[Column, list[Column]]:
    """Return a numeric sort key for (doc_id, start) and the `first` and `first_start` aggregates.

    The minimum of a number uses hash aggregation, whereas that of a struct requires a sort. The
    key is a bigint if all positions fit in one, and otherwise a much slower decimal.
    """
    bounds = df.agg(F.min("doc_id"), F.max("doc_id"), F.max("start")).first()
    min_doc_id, max_doc_id, max_start = (int(bound or 0) for bound in bounds)
    radix = max_start + 1
    fits_bigint = (max_doc_id - min_doc_id + 1) * radix < 2**63
    doc_id = col("doc_id").cast("bigint" if fits_bigint else "decimal(20, 0)")
    position = (doc_id - min_doc_id) * radix + col("start")
    first_doc_id = call_function("div", F.min(position), lit(radix)) + min_doc_id
    return position, [
        (first_doc_id if fits_bigint else F.min("doc_id")).alias("first"),
        (F.min(position) % radix).cast("int").alias("first_start"),
    ]


def _with_duplicate_info(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Add a `shared` struct with the key's earliest position and `extra_aggs`.

    The struct is null unless the key occurs at multiple positions. The earliest position is
    `first_start` in the document whose id is `first`.

    At most `SALT_BUCKETS` keys can each hold more than 1 / `SALT_BUCKETS` of the rows. These hot
    keys are resolved with a broadcast join and their rows are salted, so the join for the remaining
    keys is not skewed.
    """
    position, earliest_aggs = _encode_positions(df)
    has_duplicates = F.min(position) < F.max(position)
    key_stats = stored(
        df.groupBy(key)
        .agg(
            when(has_duplicates, struct(*earliest_aggs, *extra_aggs)).alias("shared"),
            count("*").alias("rows"),
        )
        .filter(isnotnull("shared"))
    )
    num_keys, total_rows = key_stats.selectExpr(
        "count(*)", "coalesce(sum(rows), 0)"
    ).first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_hint = (
        "shuffle_hash" if num_keys <= HASHED_KEYS_PER_TASK * num_partitions else "merge"
    )
    hot_keys = key_stats.filter(col("rows") > total_rows / SALT_BUCKETS).selectExpr(
        key, "shared AS common"
    )
    stats_by_route = key_stats.select(col(key).alias("route"), "shared")
    join_key = when(isnull("common"), col(key)).otherwise(xxhash64("doc_id"))
    return (
        df.join(broadcast(hot_keys), key, "left")
        .withColumn("route", join_key)
        .join(stats_by_route.hint(join_hint), "route", "left")
        .select(*df.columns, coalesce("common", "shared").alias("shared"))
    )


def _merge_spans(spans: DataFrame, params: _WinnowingParams) -> DataFrame:
    """Convert each text's window spans to word spans, merging adjacent or overlapping ones.

    Distinct input spans must not share a window.
    """
    bounds = _aggregate_by_text(
        spans,
        collect_set("start").alias("starts"),
        collect_set(col("last_start") + 1).alias("ends"),
    )
    # Drop the shared boundary where one span ends and the next starts.
    starts = sort_array(array_except("starts", "ends"))
    ends = sort_array(array_except("ends", "starts"))

    def is_span_start(first: Column, index: Column) -> Column:
        return coalesce(get("lasts", index - 1) + 1 < first, lit(True))

    def is_span_end(last: Column, index: Column) -> Column:
        return coalesce(last + 1 < get("firsts", index + 1), lit(True))

    merged_spans = arrays_zip(
        F.filter("firsts", is_span_start), F.filter("lasts", is_span_end)
    )
    return bounds.select(
        *TEXT_KEY,
        transform(starts, lambda start: start - 1).alias("firsts"),
        transform(ends, lambda end: end + params.length - 3).alias("lasts"),
    ).select(*TEXT_KEY, inline(merged_spans).alias("first_word", "last_word"))
