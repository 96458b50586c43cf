import random

import pytest
from pyspark.sql.functions import explode, sequence, spark_partition_id

from draftlake.llm.line_dedup import remove_repeated_runs
from draftlake.llm.passages import (
    _encode_positions,
    _with_duplicate_info,
    find_repeated_passages,
)
from draftlake.llm.staging import stored
from draftlake.plans.sizing import BROADCAST_ROWS_SETTING
from tests.llm.support import (
    documents,
    forbid_python_on_executors,
    make_keyed_documents,
    random_text,
)
from tests.support import collect_sorted_rows, settings


def expected_repeated_words(texts, length):
    """Return (doc_id, word index) for every word in a window that duplicates an earlier one."""
    first_positions, duplicates = {}, set()
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - length + 1):
            position = doc_id, start
            if (
                first_positions.setdefault(
                    tuple(words[start : start + length]), position
                )
                < position
            ):
                duplicates.update(
                    (doc_id, word_idx) for word_idx in range(start, start + length)
                )
    return sorted(duplicates)


@pytest.mark.parametrize(("length", "vocabulary"), [(2, 90), (9, 3), (50, 500)])
def test_repeated_passages_match_brute_force(spark, length, vocabulary):
    rng = random.Random(length)
    word_pool = random_text(rng, vocabulary).split()
    corpus = [["la"] * 70, ["la"] * 55, []]
    for _ in range(150):
        source = rng.choice(corpus)
        start = rng.randrange(len(source) // 2 + 1)
        passage = source[
            start : start + rng.choice([length - 1, length, length + 1, 3 * length])
        ]
        prefix, suffix = (
            rng.choices(word_pool, k=rng.choice([0, 1, 60])) for _ in range(2)
        )
        corpus.append(source if rng.random() < 0.1 else prefix + passage + suffix)
    separators = [" ", " ", "  ", "\t", "\r\n"]
    texts = [
        "".join(rng.choice(separators) + word for word in words) for words in corpus
    ]
    passages_df = find_repeated_passages(documents(spark, texts), length)
    repeated_words_df = passages_df.select(
        "doc_id", explode(sequence("first_word", "last_word"))
    )
    assert (
        collect_sorted_rows(repeated_words_df)
        == expected_repeated_words(texts, length)
        != []
    )


def detect_repeated_words(spark, texts, length):
    passages_df = find_repeated_passages(documents(spark, texts), length)
    return collect_sorted_rows(
        passages_df.select("doc_id", explode(sequence("first_word", "last_word")))
    )


def test_near_duplicates_do_not_materialize_one_row_per_window(spark, monkeypatch):
    words = random_text(random.Random(0), 4_000).split()
    row_counts = []
    edit_positions = range(120, len(words), 40)
    edited_words = [
        "edit" if i in edit_positions else word for i, word in enumerate(words)
    ]
    texts = [" ".join(words), " ".join(edited_words)]

    def store_and_count(df):
        stored_df = stored(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr("draftlake.llm.passages.stored", store_and_count)
    assert (
        detect_repeated_words(spark, texts, 50)
        == expected_repeated_words(texts, 50)
        != []
    )
    assert max(row_counts) < len(words) / 4


@pytest.mark.parametrize(("length", "group_rows"), [(7, 1), (50, 3), (50, 100_000)])
def test_finds_all_matches_with_repeated_word_runs_and_salted_fingerprints(
    spark, monkeypatch, length, group_rows
):
    monkeypatch.setattr("draftlake.llm.routing.GROUP_ROWS", group_rows)
    rng = random.Random(length)
    word_pool = random_text(rng, 40).split()
    repeat_counts = [1, 1, 2, *range(length - 2, length + 30), 200]
    texts = [
        "".join(
            f"{word} " * rng.choice(repeat_counts)
            for word in rng.choices(word_pool, k=i % 5)
        )
        for i in range(60)
    ]
    passage = random_text(rng, 2 * length).split()
    texts += [f"{i} {' '.join(passage[i:][: length + 2])} end" for i in range(9)]
    assert detect_repeated_words(spark, texts, length) == expected_repeated_words(
        texts, length
    )


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_removes_duplicate_passage_and_preserves_surrounding_text(
    spark, monkeypatch, broadcast_rows
):
    words = random_text(random.Random(0), 50).split()
    passage = " ".join(words)
    too_short = " ".join(words[1:])
    wrapped = "\n".join(" ".join(words[start : start + 20]) for start in (0, 20, 40))
    cases = [
        (None, f"no id {passage}", f"no id {passage}", 0),
        (1, f"first {passage} here", f"first {passage} here", 0),
        *[(2, f" 😀 {passage} again\n\nend\n", " 😀 again\n\nend\n", 0)] * 2,
        (3, f"top\nover {wrapped} lines", "top\nover \nlines", 1),
        (4, f"only {too_short} of it", f"only {too_short} of it", 0),
        (5, wrapped, "", 3),
        (6, f"a\nb\nc\nx {passage} y\na\nb\nc\nz", "a\nb\nc\nx y\nz", 3),
    ]
    docs_df = make_keyed_documents(spark, [case[:2] for case in cases])
    forbid_python_on_executors(monkeypatch, type(docs_df))
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        actual = collect_sorted_rows(remove_repeated_runs(docs_df))
    assert actual == [
        (doc_id, deduped, removed_lines, len(text) - len(deduped))
        for doc_id, text, deduped, removed_lines in cases
    ]


def test_deduplicates_passage_within_a_line(spark):
    passage_a, passage_b = (random_text(random.Random(seed), 50) for seed in range(2))
    rows = [
        (-(2**63), f"a {passage_a} b {passage_a} c"),
        (2**63 - 1, f"{passage_b} d {passage_b} e {passage_a}"),
    ]
    deduped_df = remove_repeated_runs(make_keyed_documents(spark, rows))
    deduped_texts = [
        text for _, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ]
    assert deduped_texts == [f"a {passage_a} b c", f"{passage_b} d e "]


def test_ignores_shared_suffix_one_word_below_min_length(spark):
    rng = random.Random(0)
    suffixes = [random_text(rng, 49) for _ in range(200)]
    texts = [
        f"{random_text(rng, 20)} {marker} {suffix}"
        for marker in "12"
        for suffix in suffixes
    ]
    assert find_repeated_passages(documents(spark, texts), 50).collect() == []


def test_passage_deduplication_can_be_disabled(spark):
    texts = [f"{i} {random_text(random.Random(0), 60)}" for i in range(2)]
    deduped_df = remove_repeated_runs(documents(spark, texts), passage_words=None)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(enumerate(texts))


@pytest.mark.parametrize("hashed_keys", [1_000_000, 0])
def test_skewed_passage_hash_is_balanced_across_partitions(
    spark, monkeypatch, hashed_keys
):
    monkeypatch.setattr("draftlake.llm.passages.HASHED_KEYS_PER_TASK", hashed_keys)
    columns = ["if(id % 3 = 0, -1, id div 3) hash", "id doc_id", "1 start"]
    skewed_df = spark.range(60_000).selectExpr(*columns)
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16}
    ):
        duplicates_df = _with_duplicate_info(skewed_df, "hash").filter(
            "shared.first = greatest(3 * hash + 1, 0)"
        )
        partition_sizes = collect_sorted_rows(
            duplicates_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(size for (size,) in partition_sizes) == 60_000 and max(
        partition_sizes
    ) < (5_000,)


@pytest.mark.parametrize(
    ("low", "high", "needs_decimals"),
    [
        (-5, 9, False),
        (2**63 - 9, 2**63 - 1, False),
        (-(2**63), 9 - 2**63, False),
        (0, 2**62, True),
    ],
)
def test_positions_use_decimal_type_only_for_wide_id_ranges(
    spark, low, high, needs_decimals
):
    positions = [(7, high, 1), (7, low, 900), (7, low, 30), (8, high, 2), (8, high, 2)]
    positions_df = spark.createDataFrame(
        positions, "hash bigint, doc_id bigint, start int"
    )
    ((_, dtype),) = positions_df.select(_encode_positions(positions_df)[0]).dtypes
    assert dtype.startswith("decimal") == needs_decimals
    result_df = _with_duplicate_info(positions_df, "hash").select("hash", "shared.*")
    assert collect_sorted_rows(result_df) == [(7, low, 30)] * 3 + [(8, None, None)] * 2
