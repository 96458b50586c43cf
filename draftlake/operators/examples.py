"""Validate, index, shuffle and batch saved examples."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from draftlake.conventions import EXAMPLE_COLUMNS, SPLITS, TEAM_COLUMNS, TEAM_SIZE
from draftlake.models.champion_index import ChampionIndex
from draftlake.operators.quality import require_empty
from draftlake.plans.ranking import with_row_number

BATCH_SIZE = 12


def is_well_formed(index: ChampionIndex) -> Column:
    """Check that an example has two teams of five known champions and a 0/1 label; never null."""
    size_checks = [f"size({team}) = {TEAM_SIZE}" for team in TEAM_COLUMNS]
    member_exprs = [
        f"get({team}, {slot})" for team in TEAM_COLUMNS for slot in range(TEAM_SIZE)
    ]
    index_checks = map(index.contains_sql, member_exprs)
    return expr(
        " AND ".join(["result_binary IN (0, 1)", *size_checks, *index_checks])
    ).eqNullSafe(True)


def filter_valid_examples(examples: DataFrame, index: ChampionIndex) -> DataFrame:
    """Return the well-formed examples in the train and test splits."""
    return examples.filter(_is_valid_example(index))


def filter_invalid_examples(examples: DataFrame, index: ChampionIndex) -> DataFrame:
    """Return the examples rejected by `filter_valid_examples`."""
    return examples.filter(~_is_valid_example(index).eqNullSafe(True))


def build_validation_report(
    examples: DataFrame, index: ChampionIndex, strict: bool = False
) -> DataFrame:
    """Count the examples that fail each validation check, grouped by `split`."""
    if strict:
        require_empty(examples.filter(~is_well_formed(index)), "malformed examples")

    def count_if_either_team(template: str) -> Column:
        return count_if(
            reduce(or_, [expr(template.format(team=team)) for team in TEAM_COLUMNS])
        )

    has_unknown = (
        f"exists({{team}}, idx -> idx IS NULL OR NOT ({index.contains_sql('idx')}))"
    )
    return examples.groupBy("split").agg(
        count("*").alias("examples"),
        count_if_either_team("{team} IS NULL").alias("null_team"),
        count_if_either_team(f"array_size({{team}}) != {TEAM_SIZE}").alias("bad_size"),
        count_if_either_team(has_unknown).alias("bad_index"),
        count_if(~col("result_binary").isin(0, 1).eqNullSafe(True)).alias("bad_label"),
        count_if(is_well_formed(index)).alias("well_formed"),
        col("split").isin(*SPLITS).eqNullSafe(True).alias("split_allowed"),
    )


def shuffle_key(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom sort key that is stable across runs, partitionings and task retries."""
    return xxhash64(lit(seed).cast("bigint"), *key_cols)


def with_shuffle_rank(
    df: DataFrame, key_cols: Sequence[str], seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add `shuffle_rank`, each row's 1-based rank in a seeded permutation of its group."""
    keyed = df.withColumn("_shuffle_key", shuffle_key(seed, *by, *key_cols))
    ranked = with_row_number(
        keyed, "shuffle_rank", order=["_shuffle_key", *key_cols], by=by
    )
    return ranked.drop("_shuffle_key")


def batch_number(rank_col: str, batch_size: int) -> Column:
    """Return the 0-based batch number for a 1-based rank."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    return expr(f"({rank_col} - 1) div {batch_size:d}")


def assign_epoch_batches(
    examples: DataFrame, epochs: int, seed: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Reshuffle each split per epoch and assign every example a rank and a batch number."""
    epoch = explode(sequence(lit(1), lit(epochs), lit(1))).alias("epoch")
    epoch_examples = examples.select(epoch, "example_id", "split")
    ranked = with_shuffle_rank(
        epoch_examples, ["example_id"], seed, by=["epoch", "split"]
    )
    return ranked.withColumn("batch_no", batch_number("shuffle_rank", batch_size))


def get_first_batch(
    examples: DataFrame, seed: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the first batch of each split's first epoch without ranking the remaining rows."""
    sort_keys = [shuffle_key(seed, lit(1), "split", "example_id"), "example_id"]
    batches = [
        examples.filter(col("split") == n).orderBy(*sort_keys).limit(batch_size)
        for n in SPLITS
    ]
    rank = (
        row_number()
        .over(Window.partitionBy("split").orderBy(*sort_keys))
        .alias("place")
    )
    return reduce(DataFrame.union, batches).select(
        "split", rank, "example_id", *EXAMPLE_COLUMNS
    )


def with_positions(examples: DataFrame) -> DataFrame:
    """Add `example_pos`, each example's 0-based position in its split by ascending id."""
    numbered = with_row_number(
        examples, "example_pos", order=["example_id"], by=["split"]
    )
    return numbered.withColumn("example_pos", col("example_pos") - 1)


def get_example_at(indexed_examples: DataFrame, split: str, position: int) -> Row:
    """Return the example at a position assigned by `with_positions`, or raise `IndexError`."""
    condition = (col("split") == validate_split_name(split)) & (
        col("example_pos") == position
    )
    example = indexed_examples.filter(condition).first()
    if example is None:
        raise IndexError(f"the {split} split has no position {position}")
    return example


def validate_split_name(name: str) -> str:
    """Return `name` if it is 'train' or 'test'; otherwise raise `ValueError`."""
    if name not in SPLITS:
        raise ValueError(f"split must be one of {SPLITS}, got {name!r}")
    return name


def _is_valid_example(index: ChampionIndex) -> Column:
    return col("split").isin(*SPLITS) & is_well_formed(index)
