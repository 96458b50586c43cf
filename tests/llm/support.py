"""Test helpers for generating synthetic text and small document DataFrames."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "ba be bi bo ka ke ki ko la le li lo ma me mi mo ra re ri ro ta te ti to".split()
)
# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row rule rules hash lines doc place salt first label score spans start end item node bin
    block path leader digest sketch rank distance task text_hash cuts removed edited draw""".split()
EDGE_CASE_TEXTS = [None, "", " \n\t", "?!", "12 34", "\0", "😀"]


def random_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate random nonsense words. Separate calls are unlikely to share a word sequence."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, texts: list[str | None], first_id: int = 0
) -> DataFrame:
    """Create a DataFrame of documents with consecutive ids starting at `first_id`."""
    return make_keyed_documents(spark, list(enumerate(texts, first_id)))


def make_keyed_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def forbid_python_on_executors(monkeypatch, dataframe_cls: type) -> None:
    """Patch `checkpoint` and `collect` to fail if the physical plan would run Python."""
    for name in ("checkpoint", "collect"):

        def check_plan_and_run(df, *args, action=getattr(dataframe_cls, name)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not re.search("Python|Pandas|Arrow", plan)
            return action(df, *args)

        monkeypatch.setattr(dataframe_cls, name, check_plan_and_run)
