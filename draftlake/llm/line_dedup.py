"""Deduplicate runs of lines by winnowing (Schleimer et al., 2003), keeping the first occurrence.

1. Fingerprint each shortest window that meets the run threshold by its minimum line hash.
   Identical runs contain identical windows, so they are guaranteed to share a fingerprint.
2. Group positions by fingerprint and discard fingerprints that occur only once.
3. Extend the remaining positions in both directions and match each span to its first occurrence.
   Matching by hash compares all positions with the same fingerprint at once, which avoids
   generating pairs even for a line that appears in a third of the corpus.
4. Merge overlapping matches into runs and remove them from the texts.

Runs that start or end mid-line are winnowed over word hashes in `passages` and removed in the
same step. Only built-in expressions are used, and a text is shuffled only if it has duplicates.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_repeat,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    instr,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from draftlake.llm.decisions import join_decisions
from draftlake.llm.passages import TEXT_KEY, contains_bytes, find_repeated_passages
from draftlake.llm.routing import with_salted_key
from draftlake.llm.staging import stored
from draftlake.plans.workspace import materialize

MIN_LINES = 3
MIN_WORDS = 50
# A line with this many bytes per required word is likely to meet the word threshold.
_LONG_WORD_BYTES = 7


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    passage_words: int | None = MIN_WORDS,
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from `text` in `docs` (doc_id, text, ...).

    Also removes later occurrences of passages of `passage_words` words, regardless of line
    boundaries, and any lines left blank as a result. Pass None to remove only whole lines.

    All rows and columns are preserved, and `removed_lines` and `removed_chars` are added or
    replaced. A text with all lines removed becomes empty. Rows with a null text or ID pass through
    unchanged. Duplicate rows are treated as one document and receive the same edits.
    """
    edits = _cuts(find_repeated_runs(docs, min_lines, min_words), "line")
    lines = split("row.text", "\n")
    if passage_words is not None:
        passage_edits = _cuts(find_repeated_passages(docs, passage_words), "word")
        edits = edits.join(passage_edits, TEXT_KEY, "full")
        edited_lines = _remove_words_from_lines(col("row.text"), col("edit.word_cuts"))
        all_removed = col("edit.line_cuts")[0]["size"] == F.size(lines)
        lines = when(isnull("edit.word_cuts") | all_removed, lines).otherwise(
            edited_lines
        )
    lines = zip_with(
        lines,
        _removal_mask(col("edit.line_cuts")),
        lambda line, is_removed: when(isnull(is_removed), line),
    )
    edit = struct(*edits.drop(*TEXT_KEY).columns).alias("edit")
    edits = materialize(edits.select(*TEXT_KEY, edit))

    removed_lines = array_size(F.filter("lines", lambda line: isnull(line)))
    removed_chars = when(isnotnull("edited"), length("row.text") - length("edited"))
    row = (
        col("row")
        .withField("text", coalesce("edited", "row.text"))
        .withField("removed_lines", coalesce(removed_lines, lit(0)).cast("bigint"))
        .withField("removed_chars", coalesce(removed_chars, lit(0)).cast("bigint"))
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    return (
        join_decisions(keyed_docs, edits, TEXT_KEY, "left")
        # The generator stops downstream filters from re-evaluating the edit per text reference.
        .select("row", explode(array(when(isnotnull("edit"), lines))).alias("lines"))
        .withColumn("edited", array_join("lines", "\n"))
        .select(row.alias("row"))
        .select("row.*")
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Find every run of at least `min_lines` lines or `min_words` words that also occurs earlier.

    Occurrences are ordered by document ID, then by position in the text. Lines are trimmed
    before comparison, and blank lines neither count toward a run nor break it.
    Adjacent or overlapping runs are merged. Returns doc_id, text_hash (to distinguish texts that
    share an ID), first_line and last_line (zero-based, inclusive), and source_doc_id (the document
    where the start of the run first occurs).
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    threshold = _RunThreshold(min_lines, min_words)
    hashed_docs = materialize(_hash_lines(docs, threshold.enough_words))
    duplicates = _find_duplicate_positions(
        stored(_select_fingerprints(hashed_docs, threshold))
    )
    seeds = duplicates.groupBy("doc").agg(collect_set("place").alias("seeds"))
    matches = _with_first_position(
        stored(_extend_seeds(hashed_docs.join(seeds, "doc"), threshold))
    )
    return _merge_matched_spans(matches.filter(struct("doc", "place") > col("first")))


def _cuts(runs: DataFrame, unit: str) -> DataFrame:
    """Collect each text's deletions in order: keep `after` lines or words, then remove `size`."""
    first = col(f"first_{unit}")
    last = col(f"last_{unit}")
    gap = (
        first - lag(last, 1, -1).over(Window.partitionBy(*TEXT_KEY).orderBy(first)) - 1
    )
    deletion = struct(first, gap.alias("after"), (last - first + 1).alias("size"))
    sorted_deletions = sort_array(collect_list("cut")).alias(f"{unit}_cuts")
    return runs.withColumn("cut", deletion).groupBy(*TEXT_KEY).agg(sorted_deletions)


def _removal_mask(deletions: Column) -> Column:
    """Build a mask through the last deletion: true for removed lines or words, null otherwise."""

    def build_segment(deletion: Column) -> Column:
        null_padding = array_repeat(lit(None).cast("boolean"), deletion["after"])
        return concat(null_padding, array_repeat(lit(True), deletion["size"]))

    return coalesce(flatten(transform(deletions, build_segment)), array())


def _remove_words_from_lines(text: Column, deletions: Column) -> Column:
    """Apply word deletions and return the lines in place, with null for any line left blank."""

    def mask_word(word: Column, is_removed: Column) -> Column:
        line_breaks = when(word.contains("\n"), substr(word, instr(word, "\n")))
        return when(is_removed, line_breaks).otherwise(word)

    def nullify_if_emptied(original: Column, edited: Column) -> Column:
        return when((original == edited) | edited.rlike(r"\S"), edited)

    words = zip_with(
        regexp_extract_all(text, lit(r"\S+\s*"), 0), _removal_mask(deletions), mask_word
    )
    edited_text = concat(regexp_extract(text, r"^\s*", 0), array_join(words, ""))
    return zip_with(split(text, "\n"), split(edited_text, "\n"), nullify_if_emptied)


class _RunThreshold(NamedTuple):
    min_lines: int
    min_words: int

    @property
    def sizes(self) -> range:
        """Span sizes to check. Any qualifying run is covered by qualifying spans of these sizes."""
        return range(1, self.min_lines + 1)

    @property
    def enough_words(self) -> int:
        """Minimum word count for a single line to qualify as a run."""
        return math.ceil(min(max(self.min_words, 1), 2**31 - 1))

    def counts(self, start: Column, size: int) -> Column:
        """Check that `lines` has `size` entries from `start` and that they meet the threshold."""
        if size >= self.min_lines:
            return start + size - 1 <= F.size("lines")
        lines = (get("lines", start + (offset - 1)) for offset in range(size))
        return sum(line["words"] for line in lines) >= self.min_words


def _normalize_spaces(text: Column) -> Column:
    """Collapse consecutive spaces and trim leading and trailing spaces."""
    collapsed = regexp_replace(text, "  +", " ")
    return trim(when(contains_bytes(text, "  "), collapsed).otherwise(text))


def _word_count(line: Column, limit: int) -> Column:
    """Count the words in a trimmed line. The result may be capped at `limit`."""
    num_bytes = octet_length(line)
    prefix = substring_index(line, " ", limit)
    exceeds_limit = (octet_length(prefix) < num_bytes) & ~contains_bytes(line, "  ")
    num_separators = octet_length(_normalize_spaces(line)) - octet_length(
        replace(line, lit(" "))
    )
    return (
        when(num_bytes == 0, 0)
        .when((num_bytes > limit * _LONG_WORD_BYTES) & exceeds_limit, limit)
        .otherwise(num_separators + 1)
    )


def _hash_lines(docs: DataFrame, word_limit: int) -> DataFrame:
    """Compute each non-blank line's hash, word count, original `number` and filtered `place`."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        word_count = _word_count(line, word_limit)
        return struct(
            xxhash64(line).alias("hash"),
            line_number.alias("number"),
            word_count.alias("words"),
        )

    def trim_line(line: Column) -> Column:
        # Trimming a character set decodes the whole line, so only use btrim when necessary.
        stripped = trim(line)
        has_tab, has_cr = (
            stripped.startswith(char) | stripped.endswith(char) for char in "\t\r"
        )
        return when(has_tab | has_cr, btrim(line, lit(" \t\r"))).otherwise(stripped)

    trimmed = transform(split("text", "\n"), trim_line)
    non_blank = F.filter(
        transform(trimmed, build_line_struct), lambda line: line["words"] > 0
    )
    return docs.filter(isnotnull("doc_id") & isnotnull("text")).select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc"),
        transform(
            non_blank, lambda line, index: line.withField("place", index + 1)
        ).alias("lines"),
    )


def _select_fingerprints(hashed_docs: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Select the minimum hash in the shortest qualifying window starting at each line.

    Windows that select the same line are consecutive, and only the first one emits a row.
    """

    def get_window_min(start: Column) -> Column:
        size = coalesce(
            *(when(threshold.counts(start, size), size) for size in threshold.sizes)
        )
        return when(start > 0, array_min(F.slice("lines", start, size)))

    start = col("start")
    current_min = get_window_min(start)
    previous_min = get_window_min(start - 1)
    selected = when(
        ~current_min["place"].eqNullSafe(previous_min["place"]), array(current_min)
    )
    return (
        hashed_docs.withColumn("start", explode("lines.place"))
        .select("doc", inline(selected))
        .filter(isnotnull("place"))
        .select("hash", "doc", "place")
    )


def _find_duplicate_positions(fingerprints: DataFrame) -> DataFrame:
    """Return the `doc` and `place` of fingerprints whose hash occurs more than once."""
    return (
        with_salted_key(fingerprints, "hash", "doc", "place")
        .withColumn("positions", count("*").over(Window.partitionBy("route")))
        .filter("positions > 1 OR scattered")
        .select("doc", "place")
    )


def _extend_seeds(seeded_docs: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Extend each text's `seeds` backward, forward or both into spans that meet the threshold."""
    start, seed = col("start"), col("seed")

    def build_span(size: int) -> Column:
        contains_seed = start + size > seed
        return when(
            contains_seed & threshold.counts(start, size), F.slice("lines", start, size)
        )

    # A span containing multiple seeds is generated only for its first seed.
    min_start = get("seeds", col("index") - 1) + 1
    starts = sequence(
        greatest(seed - (threshold.min_lines - 1), min_start, lit(1)), seed
    )
    return (
        seeded_docs.withColumn("seeds", sort_array("seeds"))
        .select("*", posexplode("seeds").alias("index", "seed"))
        .withColumn("start", explode(starts))
        .select(
            "doc", explode(array(*map(build_span, threshold.sizes))).alias("stretch")
        )
        .filter(isnotnull("stretch"))
        .select(
            "doc",
            xxhash64("stretch.hash").alias("hash"),
            array_min("stretch.place").alias("place"),
            array_max("stretch.place").alias("last_place"),
            array_min("stretch.number").alias("first_line"),
            array_max("stretch.number").alias("last_line"),
        )
    )


def _with_first_position(spans: DataFrame) -> DataFrame:
    """Keep rows whose `hash` occurs at multiple positions and add the earliest as `first`.

    To avoid skew, the few hot keys use a broadcast join and their rows are spread across all tasks.
    """
    position = struct("doc", "place")
    window = Window.partitionBy("route")
    salted = with_salted_key(spans, "hash", "doc", "place")
    hot_keys = (
        salted.filter("scattered").groupBy("hash").agg(F.min(position).alias("first"))
    )
    first_position = coalesce("first", F.min(position).over(window))
    return (
        salted.join(broadcast(materialize(hot_keys)), "hash", "left")
        .withColumn("route", expr("if(scattered, xxhash64(doc, place), route)"))
        .withColumns({"first": first_position, "positions": count("*").over(window)})
        .filter("positions > 1 OR scattered")
        .select(*spans.columns, "first")
    )


def _merge_matched_spans(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping matched spans within each text."""
    window = Window.partitionBy("doc_id", "text_hash").orderBy("place", "last_place")
    max_previous_end = F.max("last_place").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select(
            "doc.*", "place", "last_place", "first_line", "last_line", "first"
        )
        .withColumn("opens", col("place") > max_previous_end + 1)
        .withColumn("run", count_if("opens").over(window))
        .groupBy("doc_id", "text_hash", "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            min_by("first.doc.doc_id", struct("place", "first")).alias("source_doc_id"),
        )
        .drop("run")
    )
