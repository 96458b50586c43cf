"""Find credentials in text, using a trigram index to decide which rule must read which document.

Only built-in expressions are used.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from draftlake.llm.decisions import join_decisions
from draftlake.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    trigram_query,
    trigrams_in,
)
from draftlake.plans.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression that cannot match the empty string.

    Its leftmost non-overlapping matches are found first. Those whose `group` has fewer than
    `min_length` characters are then dropped.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


# Assigned passwords and keys, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of private keys, service tokens and credentials in HTTP and in URLs.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)
RULES = BASE_RULES + FORMAT_RULES

# Cuts a text into blocks that overlap by two characters, so that every trigram lies in one.
_BLOCK_PATTERN = r"(?s)(?=(.{3,514})).{1,512}"


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """The inverted index of `docs` (doc_id, text): each distinct `trigram` and `doc_id`.

    A trigram is three bytes of the text in lower case. Store the index sorted by trigram to
    serve many scans. Used directly, a scan's filter is pushed below the shuffle, so that only
    the postings which its rules ask for are built.
    """
    return (
        docs.select(
            "doc_id",
            explode(regexp_extract_all("text", lit(_BLOCK_PATTERN))).alias("block"),
        )
        .select("doc_id", lower("block").cast("binary").alias("block"))
        .withColumn("start", explode(sequence(lit(1), length("block") - 2)))
        .select(
            substring("block", col("start"), 3).cast("string").alias("trigram"),
            "doc_id",
        )
        .distinct()
    )


def find_candidate_documents(
    postings: DataFrame, queries: dict[int, Query]
) -> DataFrame:
    """Each `doc_id` that meets some query, with the numbers of those it meets as `rules`.

    Postings are intersected by grouping on the document, so a common trigram is no hot key.
    """
    asked = sorted(set().union(*map(trigrams_in, queries.values())))
    met = [
        when(_matches_query(query, col("trigrams")), number)
        for number, query in queries.items()
    ]
    return (
        postings.filter(col("trigram").isin(asked))
        .groupBy("doc_id")
        .agg(collect_set("trigram").alias("trigrams"))
        .select("doc_id", array_compact(array(*met).cast("array<int>")).alias("rules"))
        .filter(size("rules") > 0)
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """One row per match in `docs` (doc_id, text): doc_id, rule, kind, start, end.

    `rule` is the rule's place in `rules`. A span is the whole match, in code points from 0, end
    exclusive; spans of different rules may overlap. A rule with mandatory trigrams reads only
    the documents that `postings` (by default built on the way) names for it, and any other rule
    reads them all. Null and empty texts have no matches, rows without an id are skipped, and
    repeated rows give their spans once.
    """
    docs = docs.select("doc_id", "text").dropna()
    queries = {number: trigram_query(rule.pattern) for number, rule in enumerate(rules)}
    indexed = {number: query for number, query in queries.items() if query != MATCH_ALL}
    postings = build_trigram_postings(docs) if postings is None else postings
    candidates = materialize(find_candidate_documents(postings, indexed))

    def verified(number: int, rule: SecretRule) -> Column:
        due = array_contains("rules", number) if number in indexed else lit(True)
        found = struct(lit(number).alias("rule"), _match_lengths(rule).alias("matches"))
        return when(due, when(col("text").rlike(rule.pattern), found))

    def setting(name: str) -> Column:
        return lit([getattr(rule, name) for rule in rules])[col("rule")]

    outcomes = array(*(verified(number, rule) for number, rule in enumerate(rules)))
    so_far = Window.partitionBy("doc_id", "rule", "matches_hash").orderBy("number")
    return (
        join_decisions(docs, candidates, ["doc_id"], "left")
        .select("doc_id", inline(array_compact(outcomes)))
        .repartition("doc_id")
        .distinct()
        .withColumn("matches_hash", xxhash64("matches"))
        .select(
            "doc_id",
            "rule",
            "matches_hash",
            posexplode("matches").alias("number", "match"),
        )
        .withColumn("end", F.sum(col("match.gap") + col("match.size")).over(so_far))
        .filter(col("match.group_size") >= setting("min_length"))
        .select(
            "doc_id",
            "rule",
            setting("kind").alias("kind"),
            (col("end") - col("match.size")).alias("start"),
            "end",
        )
    )


def _match_lengths(rule: SecretRule) -> Column:
    """The lengths of each match, of its group and of the gap before it, which sum to positions."""
    pieces = {
        "gap": split("text", rule.pattern),
        "size": regexp_extract_all("text", lit(rule.pattern), 0),
        "group_size": regexp_extract_all("text", lit(rule.pattern), rule.group),
    }
    return arrays_zip(
        *(transform(texts, length).alias(name) for name, texts in pieces.items())
    )


def _matches_query(query: Query, trigrams: Column) -> Column:
    if isinstance(query, str):
        return array_contains(trigrams, query)
    combine = operator.and_ if isinstance(query, AllOf) else operator.or_
    return reduce(combine, (_matches_query(part, trigrams) for part in query.parts))
