"""Group rows by a hash key in a single shuffle, salting hot keys to limit skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, isnotnull, lit, pmod, xxhash64

from draftlake.plans.joins import SALT_BUCKETS
from draftlake.plans.workspace import materialize

# Keys with at most this many rows are never salted, however small the table.
GROUP_ROWS = 500


def with_salted_key(df: DataFrame, key: str, *salt_cols: str) -> DataFrame:
    """Add a salted key `route` to group by instead of the hash `key`, and a `scattered` flag.

    `df` should already be materialized. Each route belongs to one key, and most keys have one
    route. Hot keys, of which there are fewer than `SALT_BUCKETS`, are flagged as `scattered` and
    salted by `salt_cols` across a number of routes proportional to their row count.

    Counting every key would require a shuffle as large as the table, so buckets of keys are counted
    first. Keys are then counted only in buckets large enough to contain a hot key.
    """
    max_group_rows = max(2 * df.count() // SALT_BUCKETS, GROUP_ROWS)
    bucket = pmod(key, lit(SALT_BUCKETS))
    is_hot = col("count") > max_group_rows
    hot_buckets = [
        bucket_id
        for bucket_id, _ in df.groupBy(bucket).count().filter(is_hot).collect()
    ]
    hot_keys = materialize(
        df.filter(bucket.isin(hot_buckets)).groupBy(key).count().filter(is_hot)
    )
    salt = pmod(xxhash64(*salt_cols), ceil(col("count") / max_group_rows))
    return (
        df.join(broadcast(hot_keys), key, "left")
        .withColumns({"route": xxhash64(key, salt), "scattered": isnotnull("count")})
        .drop("count")
    )
