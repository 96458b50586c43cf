import random

import numpy as np
import pyarrow as pa
import pytest

from draftlake.llm import qgram_filter
from draftlake.llm.decontamination import find_leaks
from draftlake.llm.qgram_filter import MatchRule, PassageIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_keyed_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def normalize_text(text):
    return "".join(filter(str.isalnum, text.lower()))


def substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of `text`, computing the full DP table."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def edited(rng, text, num_edits):
    """Apply random typos, often only insertions or deletions to push alignments off the diagonal."""
    chars = list(text)
    operations = rng.choice([[(1, "")], [(0, "k")], [(1, ""), (0, "k"), (1, "o")]])
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(chars)), rng.choice(operations)
        chars[pos : pos + num_deleted] = inserted
    return "".join(chars)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


@pytest.mark.parametrize("hits_per_slice", [2**20, 50])
@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
def test_filter_finds_all_matches_within_max_edit_distance(
    monkeypatch, error_rate, hits_per_slice
):
    monkeypatch.setattr(qgram_filter, "_HITS_PER_SLICE", hits_per_slice)
    rng = random.Random(1)
    items = [
        normalize_text(random_text(rng, num_words))
        for num_words in (3, 4, 6, 10, 15, 22)
    ] + ["ab" * 20]
    texts = ["ab" * 200, ""]
    for item in items * 8:
        quote = edited(rng, item, int(len(item) * error_rate) + rng.randint(-1, 2))
        texts.append(
            random_text(rng, rng.randrange(4))
            + quote
            + random_text(rng, rng.randrange(4))
        )
    rule = MatchRule(error_rate, passage_letters=max(map(len, items)), min_letters=10)
    matches = PassageIndex(pa.array(items), rule).search(pa.array(texts))
    expected = [
        (row, item_idx, edits)
        for row, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (edits := substring_edit_distance(item, normalize_text(text)))
        <= len(item) * error_rate + 1e-9
    ]
    assert [*zip(matches["row"], matches["item"], matches["edits"])] == expected
    assert 10 < len(expected) < len(texts)
    for (row, item_idx, edits), start, end in zip(
        expected, matches["start"], matches["end"]
    ):
        assert (
            substring_edit_distance(
                items[item_idx], normalize_text(texts[row][start:end])
            )
            == edits
        )


def test_matches_do_not_span_document_boundaries():
    item = random_text(random.Random(2), 20)
    items = pa.array([item])
    halves = [item[:70], item[70:]]
    full_item_index = PassageIndex(items, MatchRule(passage_letters=len(item)))
    assert not len(full_item_index.search(pa.array(halves))["row"])

    index = PassageIndex(items, MatchRule())
    normalized = normalize_text(item)
    for split_at in range(7, 58):
        assert not len(
            index.search(
                pa.array([normalized[:split_at], normalized[split_at : split_at + 57]])
            )["row"]
        )
    # Each half is long enough to match by itself, but the adjacent document must not extend it.
    standalone_lengths = [
        index.search(pa.array([half]))["letters"].item() for half in halves
    ]
    assert index.search(pa.array(halves))["letters"].tolist() == standalone_lengths


@pytest.mark.parametrize("block_bytes", [10**6, 700])
def test_finds_quotes_regardless_of_formatting_and_position(spark, block_bytes):
    rng = random.Random(3)
    short_item = random_text(rng, 16)
    long_item = random_text(rng, 100)
    filler = random_text(rng, 300_000)
    reformatted = short_item.upper().replace(" ", ",\n")
    texts = [
        f"😀 {reformatted} x",
        f"{filler} {short_item}",
        long_item[: len(long_item) // 3],
        random_text(rng, 500),
    ]
    items_df = benchmark(spark, [(7, short_item), (8, long_item)])
    leaks_df = find_leaks(documents(spark, texts), items_df, block_bytes=block_bytes)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "passage", "edits") == [
        (0, 7, 0, 0),
        (1, 7, 0, 0),
        (2, 8, 0, 0),
    ]
    spans = collect_sorted_rows(leaks_df.filter("item_id = 7"), "start", "end")
    assert spans == [(2, 2 + len(reformatted)), (len(filler) + 1, len(texts[1]))]


def test_handles_edge_case_documents_and_items(spark):
    item = random_text(random.Random(4), 20)
    docs_df = make_keyed_documents(
        spark, [(None, item), (1, f"{item} {item}"), (1, f"{item} {item}")]
    )
    docs_df = docs_df.union(
        documents(spark, [*EDGE_CASE_TEXTS, "too short to count"], first_id=10)
    )
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, "too short to count"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    leaks_df = find_leaks(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(benchmark(spark, items)),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "start") == [
        *[(None, None, 0), (None, 1, 0)],
        *[(1, None, 0), (1, None, 0), (1, 1, 0), (1, 1, 0)],
    ]
    assert find_leaks(docs_df, benchmark(spark, [])).isEmpty()
    assert find_leaks(documents(spark, []), benchmark(spark, items)).isEmpty()


@pytest.mark.parametrize("words", [20, 45, 100])
def test_finds_quotes_from_any_offset_in_item(words):
    item = normalize_text(random_text(random.Random(words), words))
    texts = [
        f"123456789 {item[start : start + 64]} 987654321"
        for start in range(len(item) - 63)
    ]
    matches = PassageIndex(pa.array([item]), MatchRule()).search(pa.array(texts))
    assert [*zip(matches["row"], matches["edits"])] == [
        (row, 0) for row in range(len(texts))
    ]


@pytest.mark.parametrize("hits_per_slice", [2**20, 50])
def test_partial_quote_coverage_matches_brute_force_alignment(
    monkeypatch, hits_per_slice
):
    monkeypatch.setattr(qgram_filter, "_HITS_PER_SLICE", hits_per_slice)
    rng = random.Random(5)
    items = [normalize_text(random_text(rng, 24)) for _ in range(3)]
    texts = []
    expected = set()
    for row, (item_idx, item) in enumerate([*enumerate(items)] * 8):
        quote = item[rng.randrange(50) :][: rng.randint(55, 90)]
        texts.append(random_text(rng, 2) + edited(rng, quote, rng.randrange(9)))
        for start in range(len(item) - 63):
            if (
                substring_edit_distance(
                    item[start : start + 64], normalize_text(texts[row])
                )
                <= 6
            ):
                expected.update(
                    (row, item_idx, pos) for pos in range(start, start + 64)
                )
    matches = PassageIndex(pa.array(items), MatchRule()).search(pa.array(texts))
    quotes = zip(
        matches["row"], matches["item"], matches["passage"], matches["letters"]
    )
    assert expected == {
        (row, item_idx, start + offset)
        for row, item_idx, start, length in quotes
        for offset in range(length)
    }
    assert 5 < len(set(matches["row"])) < len(texts)
