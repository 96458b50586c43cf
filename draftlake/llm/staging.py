"""Checkpoint helpers for iterative jobs whose tables shrink with each iteration."""

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from draftlake.plans.workspace import new_scratch_path, materialize

ROWS_PER_TASK = 100_000


def materialize_coalesced(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and coalesce its partitions based on its row count.

    Rows are counted during the write. Without coalescing, every read of a small result from a large
    shuffle would launch as many tasks as that shuffle had.
    """
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("rows")))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return materialized_df.coalesce(
        max(math.ceil(observation.get.get("rows", 0) / ROWS_PER_TASK), parallelism)
    )


def stored(df: DataFrame) -> DataFrame:
    """Write a large, narrow DataFrame of hashes to shared storage as Parquet and read it back.

    A checkpoint serializes row by row, which for such rows costs more than computing them.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "hashes")
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
