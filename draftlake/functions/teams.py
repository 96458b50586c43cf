"""Expressions over teams, which are arrays of five champion indexes."""

import json
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    expr,
    sort_array,
    when,
)

from draftlake.conventions import TEAM_SIZE


def side_name(is_blue: Column) -> Column:
    """Map a boolean to 'Blue' or 'Red', preserving nulls."""
    return when(is_blue, "Blue").when(~is_blue, "Red")


def as_set(team: Column | str) -> Column:
    """Return the team's distinct champions in ascending order."""
    return sort_array(array_distinct(team))


def lineup_key(champions: Column | str) -> Column:
    """Build a key by joining the numerically sorted indexes with '-', keeping duplicates."""
    return array_join(sort_array(champions).cast("array<string>"), "-")


def matchup_id(blue: Column | str, red: Column | str) -> Column:
    """Build a key for a game's ten champions that ignores slot, team and side."""
    return lineup_key(concat(blue, red))


def team_key(blue: Column | str, red: Column | str) -> Column:
    """Build a key for a game's two lineups that ignores slot and side but not team membership."""
    return array_join(sort_array(array(lineup_key(blue), lineup_key(red))), "/")


def subset_indices(members_col: str, sizes: Iterable[int]) -> Column:
    """Return all index combinations of the given sizes; explode the result to enumerate subsets.

    The set in `members_col` holds at most one team, so there are at most 32 combinations. They
    come from a constant lookup table, which keeps the generated code small enough to compile.
    """
    sizes = tuple(sizes)
    indices_by_set_size = [
        [indices for size in sizes for indices in combinations(range(set_size), size)]
        for set_size in range(TEAM_SIZE + 1)
    ]
    lookup_sql = (
        json.dumps(indices_by_set_size).replace("[", "array(").replace("]", ")")
    )
    return expr(f"get({lookup_sql}, size({members_col}))")


def subset(members_col: str, indices_col: str, size: int) -> Column:
    """Return the `size` members at the given indices."""
    return expr(
        f"array({', '.join(f'{members_col}[{indices_col}[{i}]]' for i in range(size))})"
    )


def encode_set(
    members_col: str, indices_col: str | None = None, largest: int = 4095
) -> Column:
    """Bit-pack a sorted set of integers from 1 to `largest`, or its subset at `indices_col`.

    Encoded sets are much cheaper join and grouping keys than member arrays. The result is a single
    bigint if five members fit, and otherwise the shortest bigint array that holds them. Returns
    null for sets larger than a team.
    """
    bit_width, members_per_word = code_layout(largest)
    selected_indices = [
        f"get({indices_col}, {i})" if indices_col else i for i in range(TEAM_SIZE)
    ]
    member_exprs = [
        f"coalesce(get({members_col}, {index}), 0L)" for index in selected_indices
    ]
    word_exprs = [
        " | ".join(
            f"shiftleft({member}, {bit_width * i})" for i, member in enumerate(word)
        )
        for word in (
            member_exprs[i : i + members_per_word]
            for i in range(0, TEAM_SIZE, members_per_word)
        )
    ]
    encoded_expr = (
        word_exprs[0] if len(word_exprs) == 1 else f"array({', '.join(word_exprs)})"
    )
    return expr(f"if(size({members_col}) <= {TEAM_SIZE}, {encoded_expr}, NULL)")


def decode_set(encoded_col: str, largest: int) -> Column:
    """Decode the output of `encode_set` back into a sorted set."""
    bit_width, members_per_word = code_layout(largest)
    member_exprs = []
    for i in range(TEAM_SIZE):
        word = (
            encoded_col
            if members_per_word >= TEAM_SIZE
            else f"{encoded_col}[{i // members_per_word}]"
        )
        member_exprs.append(
            f"shiftright({word}, {bit_width * (i % members_per_word)}) & {2**bit_width - 1}L"
        )
    return expr(f"array_remove(array({', '.join(member_exprs)}), 0L)")


def code_layout(largest: int) -> tuple[int, int]:
    """Return the bits per member and members per bigint used by `encode_set`."""
    bit_width = max(largest, 1).bit_length()
    return bit_width, 63 // bit_width
