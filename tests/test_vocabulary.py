"""Tests for champion vocabularies, using synthetic names and misspellings."""

import random
from functools import cache

import pytest

from draftlake.jobs import quality
from draftlake.operators import vocabulary as names
from tests import awkward_tables
from tests.support import collect_sorted_rows


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def test_vocabulary_from_names_preserves_order_and_rejects_duplicates(spark):
    vocabulary_df = names.build_vocabulary_from_names(spark, ["b", "a", "c"])
    assert dict(collect_sorted_rows(vocabulary_df)) == {"b": 0, "a": 1, "c": 2}
    with pytest.raises(ValueError, match="twice"):
        names.build_vocabulary_from_names(spark, ["a", "a"])


def test_vocabulary_from_picks_is_sorted_in_byte_order(spark):
    picked_names = ["😀", "b", "ｚ", "B", None, "b", "é"]
    picks_df = spark.createDataFrame(
        [(name,) for name in picked_names], "champion string"
    )
    actual = collect_sorted_rows(
        names.build_vocabulary_from_picks(picks_df), "champion_idx", "champion"
    )
    assert actual == list(enumerate(["B", "b", "é", "ｚ", "😀"]))


def test_nearest_spellings_match_exhaustive_search(spark):
    rng = random.Random(2)
    words = sorted(
        {"".join(rng.choices("abAéÉ😀", k=rng.randint(1, 8))) for _ in range(400)}
    )
    known_names = rng.sample(words, 12)
    unknown_df = spark.createDataFrame(
        [(word, 1) for word in words], "name string, picks bigint"
    )
    vocabulary = names.Vocabulary(names.build_vocabulary_from_names(spark, known_names))
    result_df = names.find_nearest_spellings(unknown_df, vocabulary)

    def find_nearest(word):
        distances = [
            edits(word.replace("A", "a"), candidate.replace("A", "a"))
            for candidate in known_names
        ]
        min_distance = min(distances)
        return (
            (word, known_names[distances.index(min_distance)], min_distance)
            if min_distance <= 2
            else (word, None, None)
        )

    assert collect_sorted_rows(result_df, "name", "champion", "edits") == [
        find_nearest(word) for word in words
    ]


def test_extend_vocabulary_saves_previous_version_and_is_idempotent(
    spark, awkward_dir, store, tmp_path
):
    extended_df = quality.extend_vocabulary(spark, awkward_dir, store.folder.path)
    assert (
        dict(collect_sorted_rows(store.read("earlier_vocabulary")))
        == awkward_tables.CHAMPIONS
    )
    assert not extended_df.filter("is_new").isEmpty()
    rerun_dir = awkward_tables.write(
        tmp_path / "again", champions=extended_df.toArrow().to_pylist()
    )
    assert quality.extend_vocabulary(spark, rerun_dir).filter("is_new").isEmpty()
