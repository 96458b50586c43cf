import pytest

from draftlake.llm.decisions import join_decisions
from draftlake.plans.sizing import BROADCAST_ROWS_SETTING, MEMORY_BUDGET_SETTING
from tests.support import assert_same_rows, settings

NO_BROADCAST_SETTINGS = {BROADCAST_ROWS_SETTING: 0}


@pytest.fixture(scope="module")
def tables(spark):
    docs_df = spark.range(30_000).selectExpr(
        "nullif(int(id), 0) doc_id", "1 page", "2 decided"
    )
    decisions_df = spark.range(0, 30_000, 10).selectExpr(
        "nullif(id, 0) doc_id", "id verdict"
    )
    return docs_df, decisions_df.checkpoint()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "bounds",
    [{}, NO_BROADCAST_SETTINGS, {**NO_BROADCAST_SETTINGS, MEMORY_BUDGET_SETTING: 1}],
)
def test_all_join_strategies_match_null_safe_join(spark, tables, how, bounds):
    docs_df, decisions_df = tables
    expected_df = docs_df.join(
        decisions_df, docs_df.doc_id.eqNullSafe(decisions_df.doc_id), how
    )
    with settings(spark, bounds):
        result_df = join_decisions(docs_df, decisions_df, ["doc_id"], how)
        assert_same_rows(result_df, expected_df.drop(decisions_df.doc_id))


def test_shuffles_few_unmatched_documents(spark, tables):
    with settings(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.adaptive.enabled": False}
    ):
        result_df = join_decisions(*tables, ["doc_id"], "left_anti")
        result_df.collect()
    node = result_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert 3_000 <= node.metrics().apply("shuffleRecordsWritten").value() < 4_000
