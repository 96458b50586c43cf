"""Skew-resistant joins to lookup tables that have one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, least, struct

from draftlake.plans.sizing import broadcast_if_small, fits_broadcast
from draftlake.plans.workspace import materialize

# A single key sends at most about 1 / SALT_BUCKETS of all rows to any task, so at most
# SALT_BUCKETS keys need salting.
SALT_BUCKETS = 20_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `lookup` is small enough, otherwise fall back to `salted_join`.

    The size check evaluates `lookup`, so pass a stored or materialized DataFrame.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left shuffle join, salting each hot key in proportion to its row count.

    A first pass over `df` counts rows per key. Rows with a hot key are assigned to salt buckets
    by hashing the `spread_by` column, which is deterministic across task retries, and the matching
    lookup row is replicated once per bucket. Other keys are not replicated.
    """
    key_counts = materialize(df.groupBy(struct(*join_keys).alias("_key")).count())
    total_rows = key_counts.agg(F.sum("count")).scalar()
    num_salts = least(
        ceil(col("count") / total_rows * SALT_BUCKETS), col("count")
    ).alias("_shares")
    hot_keys = broadcast_if_small(
        materialize(key_counts.select("_key", num_salts).filter("_shares > 1"))
    )

    def add_salt(join_side: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = join_side.join(
            hot_keys, struct(*join_keys) == col("_key"), "left"
        ).fillna(1, "_shares")
        return with_salt_counts.withColumn("_salt", expr(salt_sql)).drop(
            "_key", "_shares"
        )

    salted_df = add_salt(df, f"pmod(xxhash64({spread_by}), _shares)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0L, _shares - 1))")
    # Force a sort-merge join: Spark could underestimate and broadcast a table measured too large.
    return salted_df.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")
