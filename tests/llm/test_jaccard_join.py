import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from draftlake.llm.chosen_path import ChosenPath
from draftlake.llm.components import find_component_roots
from draftlake.llm.jaccard_join import JaccardJoin
from draftlake.llm.shingles import ShingleSets
from tests.llm.support import (
    documents,
    make_keyed_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def shingles(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def replace_random_words(rng, text, num_replacements):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_replacements):
        words[pos] = random_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Generate exact and near duplicates, an edit chain, texts sharing a passage and unique texts."""
    rng = random.Random(0)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 70)
    chain = [random_text(rng, 80)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    corpus = [replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(90)]
    corpus += [
        f"{random_text(rng, 15)} {passage} {random_text(rng, 10)}" for _ in range(80)
    ]
    corpus += [
        *chain,
        *chain[:3],
        *[random_text(rng, 30)] * 100,
        *(random_text(rng, 40) for _ in range(30)),
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(("bucket_limit", "block_bytes"), [(256, 10**7), (8, 100_000)])
def test_pairs_and_classes_match_brute_force(spark, texts, bucket_limit, block_bytes):
    shingle_sets = [shingles(text) for text in texts]
    ids = range(len(texts))
    similarity = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(ids, 2)
    }
    edges = [pair for pair, value in similarity.items() if value >= 0.8]
    classes = {doc_id: {doc_id} for doc_id in ids}
    for left_id, right_id in edges:
        if right_id not in classes[left_id]:
            merged = classes[left_id] | classes[right_id]
            classes.update(dict.fromkeys(merged, merged))
    degrees = np.bincount(np.ravel(edges), minlength=len(ids))
    representative_ids = [*map(shingle_sets.index, shingle_sets)]

    search = ChosenPath(bucket_limit=bucket_limit, max_depth=8)
    join = JaccardJoin(documents(spark, texts), search=search, block_bytes=block_bytes)
    assert collect_sorted_rows(join.classes()) == [
        (doc_id, min(classes[doc_id]), degrees[doc_id]) for doc_id in ids
    ]
    assert collect_sorted_rows(join.membership()) == [*enumerate(representative_ids)]
    assert collect_sorted_rows(join.pairs()) == [
        (*pair, similarity[pair]) for pair in edges if {*pair} <= {*representative_ids}
    ]


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_runs_reach_target_recall_at_threshold_and_max_depth(recall):
    search = ChosenPath(recall=recall)
    num_pairs = 1_500
    tokens = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 100), np.uint64)
    sketches = ShingleSets([*tokens[:, :90], *tokens[:, 10:]]).sketches()
    roots = np.random.default_rng(1).integers(
        0, 2**64, num_pairs * search.runs, np.uint64
    )
    rows = np.repeat(np.arange(2 * num_pairs), search.runs)
    paths = np.tile(roots, 2)
    for _ in range(search.max_depth):
        rows, paths = search.children(sketches, rows, paths)
    colliding_rows = np.unique(
        rows[(rows < num_pairs) & np.isin(paths, paths[rows >= num_pairs])]
    )
    agreement = (sketches[colliding_rows] == sketches[colliding_rows + num_pairs]).sum(
        axis=1
    )
    assert np.sum(agreement >= search.min_agreement) / num_pairs >= recall - 0.005


def test_similarities_are_exact_when_matrix_is_chunked(texts, monkeypatch):
    monkeypatch.setattr("draftlake.llm.shingles._MATRIX_CELLS", 500)
    left, right = (
        ShingleSets.of(pa.array(batch), 5) for batch in (texts[:30], texts[30:50])
    )
    shingle_sets = [shingles(text) for text in texts[:50]]
    expected = np.array(
        [[len(a & b) / len(a | b) for b in shingle_sets] for a in shingle_sets[:30]]
    )
    assert (np.hstack([left.jaccard(left), left.jaccard(right)]) == expected).all()


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 100_000)
    nine_words = random_text(rng, 9)
    rows = [
        *[(1, None), (2, ""), (3, "?!"), (4, "?!"), (5, "!?")],
        *[
            (6, "Two words"),
            (7, "two, WORDS."),
            (7, "two, WORDS."),
            (8, "words two"),
            (None, nine_words),
        ],
        *[
            (9, nine_words),
            (10, nine_words.rsplit(" ", 1)[0]),
            (11, nine_words.split(" ", 2)[2]),
        ],
        *[
            (12, long_text),
            (13, long_text + " more"),
            (14, f"{long_text} {random_text(rng, 30_000)}"),
        ],
    ]
    classes_df = JaccardJoin(
        with_conflicting_columns(make_keyed_documents(spark, rows))
    ).classes()
    assert collect_sorted_rows(classes_df) == [
        *[(1, 1, 1), (2, 1, 1), (3, 3, 1), (4, 3, 1), (5, 5, 0)],
        *[(6, 6, 1), (7, 6, 1), (8, 8, 0)],
        *[(9, 9, 1), (10, 9, 1), (11, 11, 0)],
        *[(12, 12, 1), (13, 12, 1), (14, 14, 0)],
    ]


def test_empty_input_returns_no_classes(spark):
    assert JaccardJoin(documents(spark, [])).classes().collect() == []


def test_long_chain_and_large_star_form_two_connected_components(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (999, n) for n in range(500, 900)
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "node bigint, root bigint")
    )
    assert collect_sorted_rows(roots_df) == [(n, 0) for n in range(1, 40)] + [
        (n, 500) for n in [*range(501, 900), 999]
    ]
