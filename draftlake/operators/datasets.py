"""Build, save and load the train and test splits."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, count_if, lit, when

from draftlake.conventions import EXAMPLE_COLUMNS, GAME_KEY, SPLITS
from draftlake.models.champion_index import ChampionIndex
from draftlake.operators.cleaning import (
    CleanedGames,
    LadderInput,
    ProInput,
    clean_ladder,
    clean_pro,
)
from draftlake.operators.examples import (
    BATCH_SIZE,
    validate_split_name,
    is_well_formed,
    shuffle_key,
)
from draftlake.operators.picks import union_sources
from draftlake.operators.quality import require_empty
from draftlake.operators.vocabulary import Vocabulary
from draftlake.plans.ranking import HashRanking
from draftlake.sources.store import Store

TEST_PERCENT = 20
DATASET_REGIONS = ("europe",)


def build_splits(
    pro: ProInput,
    ladder: LadderInput,
    vocabulary: Vocabulary,
    store: Store,
    regions: Iterable[str] = DATASET_REGIONS,
    seed: int = 0,
    test_percent: int = TEST_PERCENT,
    notes: dict | None = None,
) -> DataFrame:
    """Clean the pro and ladder sources (tables or CSV files) and save them as one dataset."""
    ladder_games = clean_ladder(ladder, vocabulary, regions)
    cleaned = clean_pro(pro, vocabulary).stacked_with(ladder_games)
    return save_dataset(store, cleaned, seed, test_percent, notes)


def split_train_test(
    matches: DataFrame,
    seed: int,
    test_percent: int = TEST_PERCENT,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Shuffle the games and assign the first `test_percent` percent, rounded down, to test.

    Unlike `randomSplit`, this gives exact split sizes and is independent of partitioning.
    `extra_cols` are passed through alongside the team and label columns.
    """
    if not 0 <= test_percent <= 100:
        raise ValueError("test_percent must be from 0 to 100")
    examples = matches.select(*GAME_KEY, "league", *EXAMPLE_COLUMNS, *extra_cols)
    ranking = HashRanking(examples, shuffle_key(seed, *GAME_KEY), tie_break=GAME_KEY)
    test_size = test_percent * ranking.count // 100
    rank_ranges = {"test": (1, test_size), "train": (test_size + 1, ranking.count)}
    splits = [ranking.between(*rank_ranges[name], "shuffle_rank") for name in SPLITS]
    return union_sources(
        *[df.withColumn("split", lit(name)) for name, df in zip(SPLITS, splits)]
    )


def save_dataset(
    store: Store,
    cleaned: CleanedGames,
    seed: int,
    test_percent: int = TEST_PERCENT,
    notes: dict | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Overwrite both splits, the vocabulary and the quarantine in one commit; return the splits."""
    examples = split_train_test(cleaned.matches, seed, test_percent, extra_cols)
    splits = {
        name: examples.filter(col("split") == name).drop("split") for name in SPLITS
    }
    store.commit(replace={**splits, **cleaned.companions()}, notes=notes)
    return load_splits(store)


def save_split(
    store: Store, name: str, examples: DataFrame, index: ChampionIndex
) -> None:
    """Overwrite only the named split, raising an error if any example is malformed."""
    validate_split_name(name)
    require_empty(examples.filter(~is_well_formed(index)), "malformed examples")
    store.commit(replace={name: examples.drop("split")})


def load_split(store: Store, name: str) -> DataFrame:
    """Load a saved split and add its name as the `split` column."""
    return store.read(validate_split_name(name)).withColumn("split", lit(name))


def load_splits(store: Store) -> DataFrame:
    """Load the train and test splits as one DataFrame."""
    return union_sources(*[load_split(store, name) for name in SPLITS])


def compute_split_sizes(store: Store, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Count the examples, Blue wins and batches in each saved split, including empty splits."""
    split_counts = [
        load_split(store, name).agg(
            lit(name).alias("split"),
            count("*").alias("examples"),
            count_if(col("result_binary") == 1).alias("blue_wins"),
        )
        for name in SPLITS
    ]
    num_examples = col("examples")
    last_batch_size = when(
        num_examples > 0, (num_examples - 1) % batch_size + 1
    ).otherwise(0)
    return union_sources(*split_counts).withColumns(
        {
            "batches": ceil(num_examples / batch_size),
            "last_batch": last_batch_size.cast("int"),
        }
    )
