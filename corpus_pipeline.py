"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to shared storage and read
back, so that no stage is recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from draftlake.llm.decisions import join_decisions
from draftlake.llm.decontamination import find_leaks
from draftlake.llm.jaccard_join import JaccardJoin
from draftlake.llm.line_dedup import remove_repeated_runs
from draftlake.llm.packing import plan_sequences
from draftlake.llm.tables import read_corpus_table, read_training_labels
from draftlake.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from draftlake.plans.workspace import new_scratch_path, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Rows with null or empty text are kept. If there are no training labels, all rows are kept.
    """
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(training_docs, read_training_labels(spark, sf_dir))
    return docs.filter(
        (coalesce("text", lit("")) == "") | (model.score("text") < TOXICITY_THRESHOLD)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and drop documents left blank.

    `n_chars` is recomputed for modified rows. All other rows, including those with null or empty
    text, pass through unchanged.
    """
    deduplicated = remove_repeated_runs(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = col("removed_chars") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    retained_docs = deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
    return retained_docs.select(updated_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the document with the lowest id in each near-duplicate cluster.

    Line deduplication masks document similarity, so the first pass compares the original texts
    in `sf_dir`, looked up by id. The second pass compares the remaining documents' current texts.
    Null and empty texts form one cluster. Rows with a null id are kept, and rows that share an id
    are kept or dropped together.
    """
    original_docs = read_corpus_table(spark, sf_dir, "documents")
    dropped_ids = original_docs.select("doc_id").join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_anti"
    )
    docs = _exclude_documents(
        docs, _find_near_duplicates(_exclude_documents(original_docs, dropped_ids))
    )
    return _exclude_documents(docs, _find_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in `sf_dir`.

    Rows with null or empty text are kept. Rows that share an id, including a null id, are kept or
    dropped together.
    """
    return _exclude_documents(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences; null or empty text counts as one end token."""
    return plan_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return one row per packed segment."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _find_near_duplicates(docs: DataFrame) -> DataFrame:
    return JaccardJoin(docs).classes().filter("doc_id != class_id")


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return join_decisions(
        docs, materialize(excluded_docs.select("doc_id")), ["doc_id"], "left_anti"
    )
