from pyspark.sql.functions import count, count_distinct

from draftlake.llm.routing import GROUP_ROWS, with_salted_key
from draftlake.plans.joins import SALT_BUCKETS
from tests.support import collect_sorted_rows


def test_salts_only_hot_keys_and_bounds_group_size(spark):
    # The hot key falls in the same bucket as the rare hash 0.
    skewed_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, -{SALT_BUCKETS}, id div 3) hash", "id"
    )
    grouped = with_salted_key(skewed_df, "hash", "id").groupBy("route", "scattered")
    group_stats = collect_sorted_rows(
        grouped.agg(count_distinct("hash"), count("*")).drop("route")
    )
    assert [row for row in group_stats if not row[0]] == [(False, 1, 2)] * 10_000
    salted_sizes = [size for is_salted, _, size in group_stats if is_salted]
    assert sum(salted_sizes) == 10_000 and max(salted_sizes) < 1.5 * GROUP_ROWS
