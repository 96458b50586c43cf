"""Conversions between Arrow columns, NumPy arrays and small DataFrames."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Lists = pa.Array | pa.ChunkedArray

# Small enough for a chunk with a few hundred values per row to fit in the CPU cache.
ROWS_PER_CHUNK = 256


def to_matrix(lists: Lists) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def to_ragged(lists: Lists) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def from_ragged(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into consecutive Arrow lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return from_ragged(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def chunks(num_rows: int) -> list[slice]:
    """Return consecutive slices covering `num_rows` rows; there is always at least one."""
    return [
        slice(start, start + ROWS_PER_CHUNK)
        for start in range(0, num_rows or 1, ROWS_PER_CHUNK)
    ]


def flatten(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Flatten and concatenate arrays into a single vector."""
    return np.concatenate([array.ravel() for array in arrays])


def unflatten(flat: np.ndarray, shapes: Sequence[tuple[int, ...]]) -> list[np.ndarray]:
    """Split a vector into arrays of the given shapes; the inverse of `flatten`."""
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [
        part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)
    ]


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as metrics, ignoring keys not in the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))
