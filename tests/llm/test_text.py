import random

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from draftlake.llm.arrays import connected_components, slice_by_budget
from draftlake.llm.text import Texts, Words, decode_texts


@settings(deadline=None)
@given(st.lists(st.none() | st.text("abAB éÉß1,\n\0Σσς世😀", max_size=12), max_size=6))
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    words = Words(Texts(pa.array(texts, pa.string())))
    expected = [
        (row, word.lower().replace("ς", "σ"))
        for row, text in enumerate(texts)
        for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")
    ]
    assert words.rows.tolist() == [row for row, _ in expected]
    expected_hashes = [
        Words(Texts(pa.array([word]))).hashes()[0] for _, word in expected
    ]
    assert words.hashes().tolist() == expected_hashes
    assert len(set(expected_hashes)) == len({word for _, word in expected})


def test_ngrams_encode_order_and_distance_within_text_boundaries():
    words = Words(Texts(pa.array(["a b", "b a", "a x b", "a y b", "a"])))
    bigram_rows, bigrams = words.grams(words.hashes(), (0, 1))
    skipgram_rows, skipgrams = words.grams(words.hashes(), (0, 2))
    assert bigram_rows.tolist() == [0, 1, 2, 2, 3, 3] and len(set(bigrams)) == 6
    assert (
        skipgram_rows.tolist() == [2, 3] and skipgrams[0] == skipgrams[1] != bigrams[0]
    )


def test_replaces_invalid_utf8_bytes():
    # The input is intentionally invalid UTF-8.
    assert decode_texts(pa.array([b"a\xffb", None]).view(pa.string())) == [
        "a\ufffdb",
        "",
    ]


@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_slices_cover_all_items_within_the_budget(costs, budget):
    batches = [
        costs[batch_slice]
        for batch_slice in slice_by_budget(np.array(costs, int), budget)
    ]
    assert sum(batches, []) == costs
    assert all(sum(batch) <= budget or len(batch) == 1 for batch in batches)


def test_connected_components_are_labelled_by_min_node_id():
    rng = random.Random(0)
    src_nodes, dst_nodes = (np.array(rng.choices(range(300), k=200)) for _ in range(2))
    components = {node: {node} for node in range(300)}
    for src, dst in zip(src_nodes, dst_nodes):
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    assert connected_components(300, src_nodes, dst_nodes).tolist() == [
        min(components[node]) for node in range(300)
    ]
