from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from draftlake.errors import DataQualityError
from draftlake.jobs import datasets as jobs
from draftlake.jobs.inputs import Inputs
from draftlake.jobs.matches_sql import ALL_MATCHES_SQL, PRO_MATCHES_SQL
from draftlake.jobs.quality_sql import OBSERVED_VOCABULARY_SQL
from draftlake.operators import datasets
from draftlake.operators.examples import (
    assign_epoch_batches,
    get_example_at,
    get_first_batch,
)
from tests import awkward_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, settings

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": 7,
    "spark.sql.adaptive.enabled": False,
}


def make_synthetic_matches(spark, count):
    return spark.range(count).selectExpr(
        "if(id % 3 = 0, 'pro', 'kr') AS source",
        "string(id) AS gameid",
        "'North' AS league",
        "array(id) AS blue_champions",
        "array(id) AS red_champions",
        "int(id % 2) AS result_binary",
    )


def assert_exact_split(dataset):
    actual = collect_sorted_rows(dataset, "shuffle_rank", "split")
    ranks = range(1, len(actual) + 1)
    assert actual == [
        (rank, "test" if rank <= len(actual) // 5 else "train") for rank in ranks
    ]


@pytest.mark.parametrize("count", [0, 4, 5, 14])
def test_split_sizes_are_exact_for_small_datasets(spark, count):
    dataset = datasets.split_train_test(make_synthetic_matches(spark, count), seed=0)
    assert dataset.count() == count
    assert_exact_split(dataset)


def test_shuffle_order_depends_only_on_seed(spark):
    games = make_synthetic_matches(spark, 10_000)

    def get_shuffle_ranks(df, seed):
        shuffled = datasets.split_train_test(df, seed).orderBy(
            col("gameid").cast("int")
        )
        return shuffled.toArrow()["shuffle_rank"].to_numpy()

    baseline = get_shuffle_ranks(games, 0)
    with settings(spark, MANY_PARTITIONS):
        assert (get_shuffle_ranks(games.repartition(5), 0) == baseline).all()
    ids = np.arange(len(baseline))
    for unrelated in (
        get_shuffle_ranks(games, 1),
        ids,
        ids % 2,
        ids % 3 == 0,
        np.roll(baseline, 1),
    ):
        assert abs(np.corrcoef(baseline, unrelated)[0, 1]) < 0.04


def test_dataset_contains_selected_sources_and_rerun_overwrites(
    spark, awkward_dir, store
):
    jobs.build_dataset(spark, awkward_dir, store.folder.path, regions=["kr"], seed=4)
    dataset = jobs.build_dataset(spark, awkward_dir, store.folder.path)
    sql = f"SELECT * EXCLUDE (result) FROM ({ALL_MATCHES_SQL}) WHERE source IN ('pro', 'europe')"
    assert_same_rows(dataset.drop("shuffle_rank", "split"), run_sql(sql, awkward_dir))
    assert_exact_split(dataset)
    assert set(collect_sorted_rows(store.read("rejected_games"), "source")) == {
        ("europe",),
        ("pro",),
    }
    assert (
        dict(collect_sorted_rows(store.read("vocabulary"))) == awkward_tables.CHAMPIONS
    )


def test_pro_dataset_is_encoded_with_observed_vocabulary(
    spark, awkward_dir, store, tmp_path
):
    dataset = jobs.build_pro_dataset(spark, awkward_dir, store.folder.path)
    vocabulary = run_sql(OBSERVED_VOCABULARY_SQL, awkward_dir)
    assert_same_rows(store.read("vocabulary"), vocabulary)
    reencoded_dir = awkward_tables.write(
        tmp_path / "recoded", champions=vocabulary.to_pylist()
    )
    expected = run_sql(
        f"SELECT * EXCLUDE (result) FROM ({PRO_MATCHES_SQL})", reencoded_dir
    )
    assert_same_rows(dataset.drop("shuffle_rank", "split"), expected)
    assert_exact_split(dataset)


def test_save_split_overwrites_only_the_target_split(spark, awkward_dir, store):
    inputs = Inputs(spark, awkward_dir)
    for name, count in (("train", 30), ("test", 12), ("train", 13)):
        datasets.save_split(store, name, inputs.examples().limit(count), inputs.index)
    sizes = collect_sorted_rows(
        datasets.compute_split_sizes(store),
        "split",
        "examples",
        "batches",
        "last_batch",
    )
    assert sizes == [("test", 12, 1, 12), ("train", 13, 2, 1)]


def test_rejects_invalid_split_names_and_malformed_examples(spark, awkward_dir, store):
    inputs = Inputs(spark, awkward_dir)
    with pytest.raises(ValueError, match="'dev'"):
        datasets.save_split(store, "dev", inputs.examples(), inputs.index)
    with pytest.raises(ValueError, match="'Train'"):
        datasets.load_split(store, "Train")
    with pytest.raises(DataQualityError):
        datasets.save_split(
            store, "train", inputs.table("saved_examples"), inputs.index
        )


def test_each_epoch_shuffles_each_split_independently(spark):
    split = when(col("id") < 13, "test").otherwise("train")
    examples = spark.range(5_003).select("id", split).toDF("example_id", "split")
    with settings(spark, MANY_PARTITIONS):
        batches = (
            assign_epoch_batches(examples, 3, seed=0).orderBy("example_id").toPandas()
        )
    assert (batches.batch_no == (batches.shuffle_rank - 1) // 12).all()
    ranks = {
        key: list(group.shuffle_rank)
        for key, group in batches.groupby(["split", "epoch"])
    }
    assert len(ranks) == 6
    for (split, _), actual in ranks.items():
        assert sorted(actual) == list(range(1, 1 + (13 if split == "test" else 4_990)))
    for left, right in combinations(
        [np.arange(4_990), *[ranks["train", e] for e in (1, 2, 3)]], 2
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.06


def test_peek_batch_returns_first_batch_of_first_epoch(spark, awkward_dir):
    first_batch = jobs.epoch_batches(spark, awkward_dir).where(
        "epoch = 1 AND batch_no = 0"
    )
    actual = jobs.peek_batch(spark, awkward_dir)
    expected = first_batch.join(
        Inputs(spark, awkward_dir).examples(), ["example_id", "split"]
    )
    expected = expected.withColumn("place", col("shuffle_rank").cast("int"))
    assert actual.count() == 24
    assert_same_rows(actual, expected.select(actual.columns))


def test_large_first_batch_avoids_full_sort(spark, capsys):
    split = when(col("source") == "pro", "test").otherwise("train")
    examples = make_synthetic_matches(spark, 9_000).withColumnRenamed(
        "gameid", "example_id"
    )
    batch = get_first_batch(
        examples.withColumn("split", split), seed=0, batch_size=2_000
    )
    batch.explain()
    assert capsys.readouterr().out.count("TakeOrderedAndProject") == 2
    assert collect_sorted_rows(batch.groupBy("split").max("place")) == [
        ("test", 2_000),
        ("train", 2_000),
    ]


def test_get_example_at_returns_last_example_and_raises_out_of_range(
    spark, awkward_dir
):
    indexed_examples = jobs.examples_by_position(spark, awkward_dir)
    ids = collect_sorted_rows(indexed_examples.where("split = 'test'"), "example_id")
    assert (get_example_at(indexed_examples, "test", len(ids) - 1).example_id,) == ids[
        -1
    ]
    with pytest.raises(IndexError):
        get_example_at(indexed_examples, "test", len(ids))
