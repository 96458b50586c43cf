"""Split a DataFrame into consecutive ranges of one column so it can be loaded in batches."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list:
    """Return sorted `column` values that split `df` into up to `num_ranges` similar-size ranges."""
    if num_ranges < 2:
        return []
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = df.agg(percentile_approx(column, quantiles, 100)).first()[0]
    return sorted(set(boundaries or ()))


def cut(df: DataFrame, column: str, boundaries: Sequence) -> list[DataFrame]:
    """Split `df` at `boundaries`. Each row falls in exactly one range; nulls go in the first."""
    if not boundaries:
        return [df]
    value = col(column)
    return [
        df.filter(value.isNull() | (value <= boundaries[0])),
        *[
            df.filter((value > low) & (value <= high))
            for low, high in pairwise(boundaries)
        ],
        df.filter(value > boundaries[-1]),
    ]
