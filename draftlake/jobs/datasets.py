"""Jobs that build, store and serve the train and test splits.

Serving jobs read the saved examples, or the splits that a build job wrote to `dataset_dir`.
"""

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from draftlake.conventions import EXAMPLE_COLUMNS, SPLITS
from draftlake.jobs.inputs import Inputs
from draftlake.operators import datasets, examples
from draftlake.operators.cleaning import clean, read_pro
from draftlake.operators.examples import BATCH_SIZE
from draftlake.operators.picks import standardize_pro_picks
from draftlake.operators.vocabulary import Vocabulary, build_vocabulary_from_picks
from draftlake.plans.workspace import materialize
from draftlake.sources.csv_files import Paths
from draftlake.sources.feeds import validate_regions
from draftlake.sources.store import Store


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regions: Iterable[str] = datasets.DATASET_REGIONS,
    seed: int = 0,
    pro_csv: Paths | None = None,
    ladder_csv: Mapping[str, Paths] | None = None,
) -> DataFrame:
    """Build the training dataset: clean both sources, union, shuffle and split exactly 80/20.

    Writes `train`, `test`, `vocabulary` and `rejected_games` in one commit, and returns the
    saved splits. `pro_csv` and `ladder_csv` (keyed by region) specify CSV files to read instead
    of the picks tables.
    """
    regions = validate_regions(regions)
    inputs = Inputs(spark, data_dir)
    feeds = pro_csv or inputs.table("pro_picks"), ladder_csv or inputs.table(
        "ladder_picks"
    )
    return datasets.build_splits(
        *feeds, inputs.vocabulary, Store(spark, output_dir), regions, seed
    )


def build_pro_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    pro_csv: Paths | None = None,
) -> DataFrame:
    """Build the splits from tournament picks only, deriving the vocabulary from the data.

    See `build_dataset` for `pro_csv` and the output tables.
    """
    raw_picks, csv_quarantine = read_pro(
        spark, pro_csv or Inputs(spark, data_dir).table("pro_picks")
    )
    picks = standardize_pro_picks(raw_picks)
    vocabulary = Vocabulary(materialize(build_vocabulary_from_picks(picks)))
    cleaned = replace(clean(picks, vocabulary), unread=csv_quarantine)
    return datasets.save_dataset(Store(spark, output_dir), cleaned, seed).drop("source")


def save_and_load_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Save the `train` and `test` splits, reload them, and report their row and batch counts.

    Each split is validated and committed independently, so saving one never affects the other.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    valid_examples = inputs.examples()
    for name in SPLITS:
        split_df = valid_examples.filter(col("split") == name).select(
            "example_id", *EXAMPLE_COLUMNS
        )
        datasets.save_split(store, name, split_df, inputs.index)
    return datasets.compute_split_sizes(store, batch_size)


def epoch_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 3,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Reshuffle each split for every epoch and assign its examples to batches.

    Returns one row per epoch and example, with a 1-based rank and a 0-based batch index. A partial
    final batch is kept. The order depends only on the seed, not on the storage layout.
    """
    valid_examples = Inputs(spark, data_dir, dataset_dir=dataset_dir).examples()
    return examples.assign_epoch_batches(valid_examples, epochs, seed, batch_size)


def peek_batch(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Return one shuffled batch from each split for inspection.

    Matches the first batch of `epoch_batches` for the same seed.
    """
    valid_examples = Inputs(spark, data_dir, dataset_dir=dataset_dir).examples()
    return examples.get_first_batch(valid_examples, seed, batch_size)


def examples_by_position(
    spark: SparkSession, data_dir: str, dataset_dir: str | None = None
) -> DataFrame:
    """Assign consecutive indexes to each split's examples for lookup by position.

    Use `operators.examples.get_example_at` to fetch an example.
    """
    valid_examples = Inputs(spark, data_dir, dataset_dir=dataset_dir).examples()
    indexed_examples = examples.with_positions(
        valid_examples.select("split", "example_id", *EXAMPLE_COLUMNS)
    )
    return indexed_examples.select(
        "split", "example_pos", "example_id", *EXAMPLE_COLUMNS
    )
