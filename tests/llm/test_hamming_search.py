import random

import numpy as np
import pytest

from draftlake.llm.hamming_search import MultiIndex, nearest_codes, sign_code
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows


def table(spark, rows):
    return spark.createDataFrame(rows, "id bigint, code binary")


def brute_force_search(queries, codes, k):
    def hamming_distance(left, right):
        return (
            int.from_bytes(left, "little") ^ int.from_bytes(right, "little")
        ).bit_count()

    return [
        (query_id, rank, neighbour_id, distance)
        for query_id, query in queries
        for rank, (distance, neighbour_id) in enumerate(
            sorted((hamming_distance(query, code), code_id) for code_id, code in codes)[
                :k
            ],
            1,
        )
    ]


def make_clustered_codes(count, num_bytes):
    """Generate codes: one third identical, one third near a few centres, and one third random."""
    rng = random.Random(num_bytes)
    centres = [rng.getrandbits(8 * num_bytes) for _ in range(9)]

    def make_code(code_id):
        noise = sum(1 << bit for bit in rng.sample(range(8 * num_bytes), 3))
        choices = (
            centres[0],
            rng.choice(centres) ^ noise,
            rng.getrandbits(8 * num_bytes),
        )
        return choices[code_id % 3].to_bytes(num_bytes, "little")

    return [(code_id, make_code(code_id)) for code_id in range(count)]


@pytest.mark.parametrize(("size", "shard_rows"), [(3, 10_000), (8, 150), (16, 400)])
def test_search_matches_brute_force_including_ties(spark, size, shard_rows):
    codes = make_clustered_codes(900, size)
    neighbours_df = nearest_codes(
        table(spark, codes[::20]), table(spark, codes), 7, shard_rows, 16
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_search(
        codes[::20], codes, 7
    )


def test_finds_close_neighbours_without_scanning_most_codes(monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**64, (5_000, 1), np.uint64)
    index = MultiIndex(
        np.vstack([centres ^ np.uint64(3 << shift) for shift in range(0, 60, 6)])
    )
    original_candidates = index._candidates
    candidate_counts = []

    def track_candidates(*args):
        for query_indices, code_indices in original_candidates(*args):
            candidate_counts.append(len(code_indices))
            yield query_indices, code_indices

    monkeypatch.setattr(index, "_candidates", track_candidates)
    distances, _ = index.search(centres[:100], 10)
    assert (distances == 2).all() and sum(candidate_counts) < 100 * 50


def test_handles_edge_case_rows_and_empty_inputs(spark):
    codes = [
        (1, b"\x01"),
        (1, b"\x01"),
        (2, b"\x01\x00"),
        (3, b"\xff"),
        (3, b"\x03"),
        (4, b"\x0f"),
    ]
    codes_df = table(spark, [*codes, (5, None), (6, b""), (None, b"\x01")])
    queries_df = codes_df.filter("id IS NULL OR id IN (1, 5, 6)")
    neighbours_df = nearest_codes(
        with_conflicting_columns(queries_df), with_conflicting_columns(codes_df)
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 1, 0),
        (1, 2, 2, 0),
        (1, 3, 3, 1),
        (1, 4, 4, 3),
    ]
    assert nearest_codes(codes_df, table(spark, [])).isEmpty()
    assert nearest_codes(table(spark, []), codes_df).isEmpty()


def test_sign_code_packs_vector_signs_into_bytes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 0.1, 0.1, 0.1, 5.0], [], None]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "id int, vector array<float>"
    )
    codes_df = vectors_df.select("id", sign_code("vector").alias("code"))
    assert collect_sorted_rows(codes_df) == [
        (0, bytes([0b10000111, 0b10000000])),
        (1, b""),
        (2, None),
    ]
