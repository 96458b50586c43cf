"""Compile a regular expression into a trigram query that any matching text satisfies (Cox, 2012).

A query is a trigram, or an `AllOf` or `AnyOf` of subqueries. Trigrams are lowercase printable
ASCII. Unsupported syntax is treated as matching anything, so queries have no false negatives.
"""

import re
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is expanded into exact strings only if it matches at most this many.
MAX_EXACT_STRINGS = 16
# Syntax that Python accepts but interprets differently from Spark's Java engine: nested and
# intersected character classes, numeric escapes, \v, and the Unicode case and comments flags.
_JAVA_ONLY = re.compile(
    r"\[(?:\\.|[^\]\\])*\[|&&|\\[0-9v]|\(\?[a-zA-Z-]*[ux][a-zA-Z-]*[:)]"
)
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    if _JAVA_ONLY.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _sequence_query(nodes) -> Query:
    """Expand runs of adjacent nodes into bounded sets of exact strings, and AND their queries."""
    required, run_strings = [], {""}
    for node in nodes:
        node_strings = _exact_strings(node)
        if extended := _cross_concat(run_strings, node_strings):
            run_strings = extended
            continue
        required.append(_exact_strings_query(run_strings))
        if node_strings is None:
            required.append(_node_query(node))
        run_strings = node_strings or {""}
    return _combine_queries(AllOf, [*required, _exact_strings_query(run_strings)])


def _node_query(node) -> Query:
    opcode, value = node
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _combine_queries(AnyOf, [_sequence_query(branch) for branch in value[1]])
    if opcode in _REPEATS:
        min_count, _, body = value
        return _sequence_query(list(body) * min(min_count, 3))
    return MATCH_ALL


def _exact_strings(node) -> set[str] | None:
    """Return all strings a node matches, lowercased, or None if there are too many to enumerate."""
    opcode, value = node
    if opcode is syntax.LITERAL:
        return {chr(value).lower() if value < 128 else chr(value)}
    if opcode is syntax.RANGE and value[1] - value[0] < MAX_EXACT_STRINGS:
        return _bounded_union(
            [
                _exact_strings((syntax.LITERAL, code))
                for code in range(value[0], value[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _bounded_union([_exact_strings(member) for member in value])
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _sequence_exact_strings(value[-1])
    if opcode is syntax.BRANCH:
        return _bounded_union([_sequence_exact_strings(branch) for branch in value[1]])
    if opcode in _REPEATS and value[1] <= MAX_EXACT_STRINGS:
        min_count, max_count, body = value
        return _bounded_union(
            [
                _sequence_exact_strings(list(body) * n)
                for n in range(min_count, max_count + 1)
            ]
        )
    return None


def _sequence_exact_strings(nodes) -> set[str] | None:
    strings = {""}
    for node in nodes:
        strings = _cross_concat(strings, _exact_strings(node))
    return strings


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes is None or suffixes is None:
        return None
    return _bounded_union(
        [{prefix + suffix for prefix in prefixes for suffix in suffixes}]
    )


def _bounded_union(string_sets: list[set[str] | None]) -> set[str] | None:
    if None in string_sets:
        return None
    strings = set().union(*string_sets)
    return strings if len(strings) <= MAX_EXACT_STRINGS else None


def _exact_strings_query(strings: set[str]) -> Query:
    queries = [
        _combine_queries(AllOf, re.findall(r"(?=([ -~]{3}))", string))
        for string in strings
    ]
    return _combine_queries(AnyOf, queries)


def _combine_queries(operator: type[AllOf | AnyOf], queries: list[Query]) -> Query:
    if operator is AnyOf and MATCH_ALL in queries:
        return MATCH_ALL
    parts = frozenset().union(
        *(q.parts if isinstance(q, operator) else {q} for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else operator(parts)
