"""Tests for the built-in corpus jobs, run against the provided test datasets."""

import zlib

import pytest

from draftlake import cli
from draftlake.llm import jobs, jobs_sql
from draftlake.llm.tables import SCHEMAS, read_corpus_table
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

JOBS_WITH_SQL = [
    "deduplicated_lines",
    "nearest_embeddings",
    "near_duplicate_classes",
    "url_verdicts",
]


def held_out_accuracy(predictions_df, ground_truth_df, is_correct_expr):
    held_out_df = predictions_df.filter("held_out").join(ground_truth_df, "doc_id")
    return held_out_df.selectExpr(f"avg(int({is_correct_expr}))").first()[0]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, medium_dir, name):
    expected = run_sql(getattr(jobs_sql, f"{name.upper()}_SQL"), medium_dir, SCHEMAS)
    assert_same_rows(getattr(jobs, name)(spark, medium_dir), expected)


def test_flags_documents_containing_benchmark_items(spark, medium_dir):
    contaminated_sql = """SELECT DISTINCT doc_id FROM documents d
        JOIN benchmark b ON contains(lower(d.text), lower(b.text))"""
    flags_df = jobs.benchmark_contamination(spark, medium_dir)
    assert_same_rows(
        flags_df.filter("contaminated").select("doc_id"),
        run_sql(contaminated_sql, medium_dir, SCHEMAS),
    )
    assert flags_df.count() == read_corpus_table(spark, medium_dir, "documents").count()


@pytest.mark.parametrize(
    ("job", "truth", "is_right", "floor"),
    [
        (jobs.document_languages, "documents", "lang_pred = lang", 0.97),
        (jobs.quality_grades, "labels", "keep = (quality = 1)", 0.97),
        (jobs.toxicity_scores, "labels", "predicted = toxic", 0.95),
    ],
)
def test_models_meet_minimum_accuracy_on_held_out_documents(
    spark, medium_dir, job, truth, is_right, floor
):
    ground_truth_df = read_corpus_table(spark, medium_dir, truth)
    assert held_out_accuracy(job(spark, medium_dir), ground_truth_df, is_right) >= floor


@pytest.mark.parametrize(
    ("job", "folds", "fold"),
    [
        (jobs.document_languages, 4, 2),
        (jobs.quality_grades, 5, 0),
        (jobs.toxicity_scores, 5, 0),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, small_dir, tmp_path, job, folds, fold
):
    held_out_expr = f"crc32(string(doc_id)) % {folds} = {fold}"
    corrupted_columns = {
        "documents": ["text", f"if({held_out_expr}, 'xx', lang) lang"],
        "labels": [
            f"if({held_out_expr}, 1 - {name}, {name}) {name}"
            for name in ("quality", "toxic")
        ],
    }
    for name, columns in corrupted_columns.items():
        corrupted_df = read_corpus_table(spark, small_dir, name).selectExpr(
            "doc_id", *columns
        )
        corrupted_df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = job(spark, small_dir)
    assert_same_rows(job(spark, str(tmp_path)), result_df)
    for doc_id, held_out in collect_sorted_rows(result_df, "doc_id", "held_out"):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)


@pytest.fixture(scope="module", params=[0, 1], ids=["empty", "nulls"])
def bare_tables(spark, tmp_path_factory, request):
    """Write tables with no rows, or one row null except for its id; return (folder, row count)."""
    folder = tmp_path_factory.mktemp("bare")
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame([{schema.split()[0]: 20}] * request.param, schema)
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), request.param


@pytest.mark.parametrize("name", cli.all_jobs([jobs]))
def test_cli_job_handles_empty_tables_and_nulls(
    spark, bare_tables, tmp_path, monkeypatch, name
):
    (input_dir, row_count), output_path = bare_tables, str(tmp_path / "result")
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main([name, input_dir, "--save-to", output_path], [jobs], SCHEMAS)
    # Every job keeps the id-only row except nearest_embeddings: a null embedding has no neighbours.
    assert spark.read.parquet(output_path).count() == (
        0 if name == "nearest_embeddings" else row_count
    )
