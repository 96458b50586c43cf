"""Skew-resistant ranking that avoids shuffling an entire group to one task."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from draftlake.plans.sizing import collect_bounded, collect_within_budget
from draftlake.plans.workspace import materialize
from draftlake.session import get_shuffle_partitions

_SPAN_BYTES = 128
_BUCKETS_PER_PARTITION = 8


def top_per_group(
    df: DataFrame,
    by: Sequence[Column | str],
    order: Sequence[Column | str],
    top_n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a 1-based rank in `rank_col`.

    Spark applies a rank filter of this form both before and after the shuffle, so each map task
    emits at most `top_n` rows per group regardless of group size. The optimization only applies
    up to a `top_n` of 1,000, so use this for small limits.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= top_n)


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive bigint row numbers 1..N within each group; `order` must break all ties.

    A window would sort each group in one task. Range partitioning instead spreads large groups
    across tasks, and a row's number is its position within its span (a group's rows in one
    partition) plus the group's row count in preceding partitions. This collects one count per
    span to the driver, so it suits a few large groups; use a window when there are many groups.
    """
    sort_keys = [*by, *order]
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_span", struct(spark_partition_id().alias("_partition"), *by))
        .withColumn("_sequence", monotonically_increasing_id())
    )
    span_stats = partitioned.groupBy("_span").agg(
        count("*").alias("rows"), F.max("_sequence").alias("last")
    )
    offsets = _shifts(
        collect_within_budget(span_stats, "the list of spans", _SPAN_BYTES), by
    )
    return partitioned.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_span"
    ).select(*df.columns, expr("_sequence + _shift").alias(output_col))


class HashRanking:
    """Ranks rows 1..N by a uniform 64-bit hash, materializing the input only once.

    The hash's leading bits split the rows into evenly sized buckets without sampling. A row's rank
    is its position within its bucket plus the row count of all preceding buckets. There are a few
    buckets per shuffle partition.
    """

    def __init__(self, df: DataFrame, key: Column, tie_break: Sequence[str]):
        bucket_bits = (
            _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        ).bit_length()
        self._order = ["_key", *tie_break]
        keyed_df = materialize(df.withColumn("_key", key))
        self._rows = keyed_df.withColumn(
            "_bucket", shiftright("_key", 64 - bucket_bits)
        )
        bucket_sizes = collect_bounded(
            self._rows.groupBy("_bucket").count(), 2**bucket_bits, "the bucket list"
        )
        bucket_sizes = bucket_sizes.sort_by("_bucket")
        offsets = pc.subtract(
            pc.cumulative_sum(bucket_sizes["count"]), bucket_sizes["count"]
        )
        self._buckets = bucket_sizes.append_column("_before", offsets)
        self.count = pc.sum(bucket_sizes["count"]).as_py() or 0

    def between(self, min_rank: int, max_rank: int, rank_col: str) -> DataFrame:
        """Return rows ranked `min_rank` to `max_rank` inclusive, with the rank in `rank_col`.

        Only the buckets that overlap this range are sorted.
        """
        start = pc.field("_before") + 1
        end = pc.field("_before") + pc.field("count")
        buckets_in_range = self._buckets.filter(
            (end >= min_rank) & (start <= max_rank)
        ).drop_columns("count")
        rank_in_bucket = F.row_number().over(
            Window.partitionBy("_bucket").orderBy(*self._order)
        )
        return (
            self._rows.join(
                broadcast(self._rows.sparkSession.createDataFrame(buckets_in_range)),
                "_bucket",
            )
            .withColumn(rank_col, col("_before") + rank_in_bucket)
            .filter(col(rank_col).between(min_rank, max_rank))
            .drop("_bucket", "_key", "_before")
        )


def _shifts(span_stats: pa.Table, by: Sequence[str]) -> pa.Table:
    """Compute the offset that converts each span's sequence IDs to row numbers in its group."""
    span_stats = span_stats.sort_by("last")
    running_counts, offsets = Counter(), []
    for span in span_stats.to_pylist():
        group_key = tuple(span["_span"][key] for key in by)
        running_counts[group_key] += span["rows"]
        offsets.append(running_counts[group_key] - span["last"])
    return pa.table(
        {"_span": span_stats["_span"], "_shift": pa.array(offsets, pa.int64())}
    )
