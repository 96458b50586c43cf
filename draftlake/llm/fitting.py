"""Fit a linear text model on shards of labelled documents, and average the shards' weights."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from draftlake.llm.memory import limit_text_batches, release_freed_memory
from draftlake.plans.workspace import materialize

MAX_TRAINING_ROWS = 200_000
SHARD_BYTES = 16 * 1024 * 1024

# Takes a shard's texts and labels; returns feature ids and their weights.
Learner = Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray]]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the `text` and `label` of up to `max_rows` documents, sampled by id hash.

    Null ids and labels are ignored, and a document with multiple labels gets the maximum. Labels
    are sampled before the join and broadcast, so the corpus is filtered without a shuffle.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.withColumn("draw", pmod(xxhash64("doc_id"), 2**53) / 2**53)
        .filter(col("draw") * valid_labels.count() < max_rows)
        .groupBy("draw", "doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    return materialize(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )


def fit_averaged_weights(
    sample: DataFrame,
    learner: Learner,
    max_weights: int,
    shard_bytes: int = SHARD_BYTES,
    weighted: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Run `learner` on each shard of `sample` and return sorted feature ids and mean weights.

    Negative ids are intercepts and are always kept. Other features are kept by absolute weight, up
    to `max_weights` in total, which bounds the model size before it is collected or broadcast.
    Shards count equally unless `weighted` is set, meaning that `learner` has already scaled each
    result by the shard's share of the mean.
    """
    total_bytes = sample.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 64)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)

    def fit_shard(shard: pa.Table) -> pa.Table:
        order = pc.sort_indices(shard, [("draw", "ascending"), ("text", "ascending")])
        labels = shard["label"].take(order).to_numpy()
        features, weights = learner(shard["text"].take(order).combine_chunks(), labels)
        release_freed_memory()
        return pa.table({"feature": features, "weight": weights})

    limit_text_batches()
    model = (
        sample.withColumn("shard", pmod(F.hash("doc_id"), num_shards))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature bigint, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / (1 if weighted else num_shards)).alias("weight"))
        .orderBy(col("feature") >= 0, F.abs("weight").desc(), "feature")
        .limit(max_weights)
        .toArrow()
        .sort_by("feature")
    )
    return model["feature"].to_numpy(), model["weight"].to_numpy()
