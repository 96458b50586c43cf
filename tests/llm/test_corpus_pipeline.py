"""Tests for the corpus pipeline. All text, including insults and benchmark leaks, is synthetic."""

import random

import pytest

import corpus_pipeline
from draftlake.llm.tables import SCHEMAS, read_corpus_table
from draftlake.plans.sizing import BROADCAST_ROWS_SETTING
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import collect_sorted_rows, settings

RNG = random.Random(0)
CLEAN_TEXTS = ["\n".join(random_text(RNG, 45) for _ in range(2)) for _ in range(60)]
BENCHMARK_ITEM = random_text(RNG, 25)
UNIQUE_TEXTS = [random_text(RNG, 120) for _ in range(2)]
SHORT_TEXT = random_text(RNG, 45)
TEXTS = {
    **dict(enumerate(CLEAN_TEXTS)),
    **{doc_id: f"{random_text(RNG, 40)} grumbleskunk" for doc_id in range(100, 120)},
    200: CLEAN_TEXTS[0],
    201: f"{UNIQUE_TEXTS[0]}\n{CLEAN_TEXTS[1]}",
    202: f"{UNIQUE_TEXTS[1]} {' '.join(CLEAN_TEXTS[3].split()[20:71])} the end",
    203: CLEAN_TEXTS[2] + " and more",
    299: SHORT_TEXT,
    300: SHORT_TEXT + " and more",
    400: f"{random_text(RNG, 30)} {BENCHMARK_ITEM.upper()} {random_text(RNG, 30)}",
    500: None,
    501: "",
    502: random_text(RNG, 50_000),
    600: f"{random_text(RNG, 30)}\n{CLEAN_TEXTS[1]}",
}
DROPPED_IDS_BY_STAGE = {
    "toxicity": set(range(100, 120)),
    "line_dedup": {200},
    "near_duplicates": {203, 300, 501},
    "decontamination": {400},
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text or ""))
            for doc_id, text in TEXTS.items()
        ],
        "labels": [(doc_id, None, int(doc_id >= 100)) for doc_id in range(115)],
        "benchmark": [(0, BENCHMARK_ITEM), (1, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    null_id_df = spark.createDataFrame(
        [(None, "no id", None, None, None)], SCHEMAS["documents"]
    )
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id IN (5, 300)")).union(null_id_df)
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, corpus_dir).checkpoint()
        assert result_df.dtypes == docs_df.dtypes
        expected_ids = [
            row
            for row in collect_sorted_rows(docs_df, "doc_id")
            if row[0] not in DROPPED_IDS_BY_STAGE[name]
        ]
        assert collect_sorted_rows(result_df, "doc_id") == expected_ids
        docs_df = result_df
    expected_texts = {
        **TEXTS,
        201: UNIQUE_TEXTS[0],
        202: f"{UNIQUE_TEXTS[1]} the end",
        600: TEXTS[600].split("\n")[0],
    }
    for doc_id, text, n_chars in collect_sorted_rows(
        docs_df.dropna(subset="doc_id"), "doc_id", "text", "n_chars"
    ):
        assert (text, n_chars) == (
            expected_texts[doc_id],
            len(expected_texts[doc_id] or ""),
        )


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_full_pipeline_packs_remaining_documents(spark, corpus_dir, broadcast_rows):
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert {row.doc_id for row in packed_df.collect()} == set(TEXTS).difference(
        *DROPPED_IDS_BY_STAGE.values()
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, corpus_dir, name):
    empty_df = spark.createDataFrame([], SCHEMAS["documents"])
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, empty_df, corpus_dir).collect() == []
    )


def test_near_duplicates_are_detected_by_similarity_not_fraction_removed(
    spark, tmp_path
):
    rng = random.Random(1)
    words = random_text(rng, 400).split()
    unique_text = random_text(rng, 80)
    reworded = [
        "other" if i >= 160 and i % 40 == 0 else word for i, word in enumerate(words)
    ]
    texts = [" ".join(words), " ".join(reworded), " ".join([unique_text, *words[:100]])]
    rows = [(doc_id, text, None, "web", len(text)) for doc_id, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows, SCHEMAS["documents"])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs_df = stage(spark, docs_df, str(tmp_path)).checkpoint()
    assert collect_sorted_rows(docs_df, "doc_id", "text") == [
        (0, texts[0]),
        (2, f"{unique_text} "),
    ]
