"""Built-in corpus jobs. Each takes a SparkSession and the directory of the corpus tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    expr,
    isnotnull,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from draftlake.llm.chosen_path import ChosenPath
from draftlake.llm.decontamination import find_leaks
from draftlake.llm.hamming_search import nearest_codes, sign_code
from draftlake.llm.jaccard_join import JaccardJoin
from draftlake.llm.language import LanguageModel
from draftlake.llm.line_dedup import MIN_LINES, MIN_WORDS, remove_repeated_runs
from draftlake.llm.packing import plan_sequences
from draftlake.llm.qgram_filter import MatchRule
from draftlake.llm.quality import QualityModel
from draftlake.llm.secret_scan import BASE_RULES, find_secrets
from draftlake.llm.tables import (
    is_held_out,
    in_fold,
    read_corpus_table,
    read_training_labels,
)
from draftlake.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from draftlake.llm.url_filter import UrlRules

# Default URL rules as (host, path, action) tuples.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove duplicate line sequences and passages, keeping the first occurrence.

    Returns one row per document, with the remaining text and the lines and characters removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs, min_lines, min_words, passage_words=min_words)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, error_rate: float = MatchRule.error_rate
) -> DataFrame:
    """Flag documents that contain an exact or approximate match of a benchmark item.

    Returns one row per document, with the matched items and their spans in code points.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    spans = sort_array(collect_set(struct("start", "end", "item_id", "edits")))
    leaks = find_leaks(docs, benchmark, MatchRule(error_rate))
    leaks = leaks.groupBy("doc_id").agg(spans.alias("spans"))
    spans = coalesce("spans", array())
    return docs.join(leaks, "doc_id", "left").select(
        "doc_id",
        (size(spans) > 0).alias("contaminated"),
        size(array_distinct(spans["item_id"])).alias("n_items"),
        spans.alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str, min_grade: int = 1) -> DataFrame:
    """Predict each document's quality grade and set `keep` if it is likely to reach `min_grade`.

    Training labels are 0 for low quality, 1 for well written but toxic, and 2 for well written and
    not marked toxic. 20% of the documents are held out from training. Returns one row per
    document, with its expected grade and the probability of `min_grade` or higher.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    grade = expr(
        "CASE WHEN quality <= 0 THEN 0 WHEN quality > 0 THEN if(toxic > 0, 1, 2) END"
    )
    labels = read_training_labels(spark, data_dir).withColumn("grade", grade)
    rating = QualityModel.fit(docs, labels).rate("text", min_grade)
    return docs.withColumn("rating", rating).select(
        "doc_id",
        is_held_out(),
        "rating.*",
        (col("rating.tail_probability") >= 0.5).alias("keep"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's primary language and the language of each of its spans.

    The model is trained on documents with a language label, with 25% held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    prediction = LanguageModel.fit(docs.filter(~held_out)).identify("text")
    return docs.withColumn("found", prediction).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 20
) -> DataFrame:
    """Find each query's exact `k` nearest embeddings by Hamming distance between sign bits.

    The queries are the rows whose id is divisible by `query_every`, and all rows are searched.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), sign_code("embedding").alias("code")
    )
    neighbors = nearest_codes(codes.filter(col("id") % query_every == 0), codes, k)
    return neighbors.withColumnRenamed("id", "vec_id")


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = ChosenPath.threshold
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles.

    Returns one row per document, with the minimum id in its cluster and its link count.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(docs, search=ChosenPath(threshold)).classes()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on an 80% split of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
    scored = docs.select("doc_id", is_held_out(), model.score("text").alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] | str = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, defaulting to allow.

    `rules` lists (host, path, action), or is the path of a Parquet table with those columns.
    """
    schema = "host string, path string, action string"
    if isinstance(rules, str):
        rules_df = spark.read.schema(schema).parquet(rules)
    else:
        rules_df = spark.createDataFrame(rules, schema)
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return UrlRules.build(rules_df).judge(pages).drop("url")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    Returns one row per document. `spans` lists the matches of all rules as kind:start:end. The
    base rules also get match counts and a digest of their spans for comparing scans.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    span = struct(
        "start", "rule", concat_ws(":", "kind", "start", "end").alias("label")
    )

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    counts = [
        count_if(col("kind") == rule.kind).alias(f"n_{rule.kind}")
        for rule in BASE_RULES
    ]
    return (
        docs.select("doc_id")
        .distinct()
        .join(find_secrets(docs), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *counts,
            sha2(format_spans(col("rule") < len(BASE_RULES)), 256).alias("base_sha256"),
            format_spans(isnotnull("rule")).alias("spans"),
        )
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack document tokens into sequences of `capacity` tokens using best-fit bin packing.

    Returns one row per document chunk, with its sequence, its offset in that sequence and a
    checksum of its token ids. The default tokenizer is loaded from the directory given by the
    TOKENIZER_DIR environment variable.
    """
    return plan_sequences(
        read_corpus_table(spark, data_dir, "documents"), capacity, tokenizer_file
    )
