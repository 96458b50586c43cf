import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from draftlake.llm.line_dedup import (
    _with_first_position,
    remove_repeated_runs,
    find_repeated_runs,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    forbid_python_on_executors,
    make_keyed_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def brute_force_duplicate_runs(texts, min_lines, min_words):
    """Deduplicate by comparing every run of lines to all earlier runs, merging adjacent matches."""
    seen, results = set(), []
    for text in texts:
        lines, removed_lines = text.split("\n"), set()
        nonblank_lines = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for start in range(len(nonblank_lines)):
            for stop in range(start + 1, len(nonblank_lines) + 1):
                line_numbers, run = zip(*nonblank_lines[start:stop])
                if run in seen and (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                ):
                    removed_lines.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        for (prev_line_no, _), (next_line_no, _) in pairwise(nonblank_lines):
            if {prev_line_no, next_line_no} <= removed_lines:
                removed_lines.update(range(prev_line_no, next_line_no))
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
        results.append(
            (
                len(results),
                deduped_text,
                len(removed_lines),
                len(text) - len(deduped_text),
            )
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 6), (5, 9)])
def test_deduplication_matches_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "a",
        " a\r",
        "A",
        *(random_text(rng, num_words) for num_words in (1, 1, 1, 2, 2, 3, 7)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(16))) for _ in range(120)]
    texts += [f"new {i}\n{rng.choice(texts)}\nend {i}" for i in range(30)]
    deduped_df = remove_repeated_runs(
        documents(spark, texts).repartition(5), min_lines, min_words
    )
    assert collect_sorted_rows(deduped_df) == brute_force_duplicate_runs(
        texts, min_lines, min_words
    )


def test_handles_long_words_mixed_whitespace_and_salted_hashes(spark, monkeypatch):
    monkeypatch.setattr("draftlake.llm.routing.GROUP_ROWS", 5)
    rng = random.Random(0)
    line_pool = [
        sep.join(["w" * 30] * num_words)
        for sep in (" ", "   ")
        for num_words in range(6)
    ]
    line_pool += [" \t a", "a\r ", "a", "a \tb"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(6))) for _ in range(150)]
    deduped_df = remove_repeated_runs(documents(spark, texts), 3, 4, passage_words=None)
    assert collect_sorted_rows(deduped_df) == brute_force_duplicate_runs(texts, 3, 4)


def test_run_extends_in_both_directions_and_reports_source_document(spark, monkeypatch):
    run = [f"shared line {i}" for i in range(12)]
    passage = random_text(random.Random(0), 51)
    texts = [
        "\nother\n".join(run),
        "\n".join([*run, "x", passage]),
        "\n".join(["before", *run, "after", passage, "y", *run[:2]]),
    ]
    docs_df = documents(spark, texts)
    forbid_python_on_executors(monkeypatch, type(docs_df))
    actual = collect_sorted_rows(
        find_repeated_runs(docs_df),
        "doc_id",
        "first_line",
        "last_line",
        "source_doc_id",
    )
    assert actual == [(2, 1, 12, 1), (2, 14, 14, 1)]
    assert collect_sorted_rows(remove_repeated_runs(docs_df), "removed_lines") == [
        (0,),
        (0,),
        (13,),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    duplicate = "one\ntwo\nthree"
    rows = [
        (1, duplicate),
        (1, duplicate),
        (2, duplicate),
        (2, duplicate),
        (2, "own"),
        (None, duplicate),
    ]
    docs_df = make_keyed_documents(spark, rows).union(
        documents(spark, EDGE_CASE_TEXTS * 2, first_id=10)
    )
    deduped_df = remove_repeated_runs(
        with_conflicting_columns(docs_df).withColumn("removed_lines", lit("x"))
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "removed_lines",
        "removed_chars",
    ]
    assert set(collect_sorted_rows(deduped_df, *CONFLICTING_COLUMN_NAMES)) == {
        ("mine",) * len(CONFLICTING_COLUMN_NAMES)
    }
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "removed_lines") == [
        *[
            (None, duplicate, 0),
            (1, duplicate, 0),
            (1, duplicate, 0),
            (2, "", 3),
            (2, "", 3),
            (2, "own", 0),
        ],
        *[(doc_id, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2, 10)],
    ]


def test_long_text_is_not_truncated(spark):
    unique_lines = [f"line {i}" for i in range(10_000)]
    text = "\n".join(f"{line}\na\nb\nc" for line in unique_lines)
    (result,) = remove_repeated_runs(documents(spark, [text])).collect()
    assert result.text.split("\n") == [
        unique_lines[0],
        "a",
        "b",
        "c",
        *unique_lines[1:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []


def test_skewed_line_hash_is_balanced_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id div 3) hash", "id doc", "1 place"
    )
    spark_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
    }
    with settings(spark, spark_conf):
        partition_sizes = collect_sorted_rows(
            _with_first_position(skewed_df).groupBy(spark_partition_id()).count(),
            "count",
        )
    assert sum(size for (size,) in partition_sizes) == 30_000 and max(
        partition_sizes
    ) < (2_500,)
