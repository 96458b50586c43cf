import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from draftlake.llm import tokenizing
from draftlake.llm.packing import (
    DEFAULT_TOKENIZER,
    Packer,
    assemble_sequences,
    best_fit,
    plan_sequences,
)
from draftlake.llm.tokenizing import Encoder, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_keyed_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"aAbZéÉßİıJΣσЯя世1.,!?'-_ \t\n\x0b\x1c\x85\xa0\u0301\u030c\u0958\0😀",
    "'s",
    "<|endoftext|>",
]


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Tokenizer.from_file(tokenizer_path()))


def count_gapless_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, plain, texts):
    assert encoder.works_by_word
    assert encoder.encode(pa.array(["", *texts], pa.string())[1:]).to_pylist() == [
        *map(plain, texts)
    ]


def test_encoding_is_correct_after_word_cache_reset(encoder, plain, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 20)
    for seed in range(5):
        text = random_text(random.Random(seed), 30)
        assert encoder.encode(pa.array([text])).to_pylist() == [plain(text)]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    text = "Two  Words.\n"
    assert Encoder(tokenizer).encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20)):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= 20), default=0
        )
        assert offset == bin_loads[bin_id] == best_load
        bin_loads[bin_id] += length


def test_document_tokens_round_trip_through_packing(spark, plain):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(random_text(rng, n) for n in range(60)),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, texts)), tokenizer_path(), 64, 0
    )
    packed_df = Packer(64, node_items=16, fan_in=4).pack(pieces_df)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(packed_df, 64)
    tokens_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        sequence = sequences[piece.sequence_id]
        assert piece.start == len(tokens_by_doc[piece.doc_id]) == 64 * piece.piece
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        token_ids = np.frombuffer(sequence.ids, "<u4", piece.length, 4 * piece.offset)
        tokens_by_doc[piece.doc_id] += token_ids.tolist()
    assert [*tokens_by_doc.values()] == [[*plain(text), 0] for text in texts]


def test_merging_underfilled_bins_improves_packing_efficiency(spark):
    pieces_df = spark.range(3_000).selectExpr("id", "pmod(hash(id), 300) + 1 AS length")
    lower_bound = math.ceil(pieces_df.groupBy().sum("length").first()[0] / 2048)
    merged_count = count_gapless_sequences(
        Packer(node_items=40, fan_in=10).pack(pieces_df), 2048
    )
    unmerged_count = count_gapless_sequences(
        Packer(full_share=0, node_items=40, fan_in=10).pack(pieces_df), 2048
    )
    assert merged_count <= 1.05 * lower_bound < 1.15 * lower_bound < unmerged_count


def test_pack_handles_invalid_lengths_duplicate_rows_and_extra_columns(spark):
    lengths = [None, 0, 11, *[6] * 40]
    pieces_df = spark.createDataFrame(
        [(n, "old") for n in lengths], "length int, offset string"
    )
    packed_df = Packer(10, node_items=8, fan_in=8).pack(
        with_conflicting_columns(pieces_df)
    )
    assert collect_sorted_rows(packed_df.filter("sequence_id IS NULL"), "length") == [
        (None,),
        (0,),
        (11,),
    ]
    assert (
        count_gapless_sequences(packed_df.filter("sequence_id IS NOT NULL"), 10) == 40
    )
    assert set(collect_sorted_rows(packed_df, "row", "item", "node", "bin")) == {
        ("mine",) * 4
    }


def test_plan_checksums_cover_long_duplicate_and_null_id_documents(spark, plain):
    long_text = random_text(random.Random(1), 100_000)
    plan_df = plan_sequences(
        make_keyed_documents(spark, [(None, None), (1, "a"), (1, "a"), (2, long_text)])
    )
    count_gapless_sequences(plan_df, 2048)
    expected = []
    for doc_id, text in [(None, None), (1, "a"), (1, "a"), (2, long_text)]:
        token_ids = np.array([*plain(text), 0], "<u4")
        expected += [
            (doc_id, start, zlib.crc32(token_ids[start : start + 2048]))
            for start in range(0, len(token_ids), 2048)
        ]
    assert collect_sorted_rows(plan_df, "doc_id", "start", "ids_crc32") == expected
    assert plan_sequences(documents(spark, [])).collect() == []
