"""The champion vocabulary, which defines valid codes and the layout of every champion matrix."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from draftlake.errors import DataQualityError, TableTooLargeError
from draftlake.models.arrays import to_matrix
from draftlake.plans.sizing import (
    DEFAULT_MEMORY_BUDGET,
    MEMORY_BUDGET_SETTING,
    collect_within_budget,
    memory_budget,
)

_CELLS_PER_CHUNK = 2**19


@dataclass(frozen=True, eq=False)
class ChampionIndex:
    """The `champion_idx` codes in ascending order. A code's position is its matrix row index."""

    codes: np.ndarray
    max_matrix_bytes: int = DEFAULT_MEMORY_BUDGET

    @classmethod
    def of(cls, champions: DataFrame) -> "ChampionIndex":
        """Build the index from a DataFrame with one row per champion."""
        rows = collect_within_budget(
            champions.select("champion_idx"), "the vocabulary", 8
        )
        return cls(
            np.sort(rows["champion_idx"].to_numpy()),
            memory_budget(champions.sparkSession),
        )

    def __len__(self) -> int:
        return len(self.codes)

    @property
    def pair_shape(self) -> tuple[int, int]:
        """The shape of a champion-by-champion matrix. Raises if it exceeds the memory budget."""
        if 8 * len(self) ** 2 > self.max_matrix_bytes:
            raise TableTooLargeError(
                f"raise {MEMORY_BUDGET_SETTING} to pair {len(self)} champions"
            )
        return len(self), len(self)

    def chunks(self, num_rows: int) -> list[slice]:
        """Split `num_rows` rows into slices that keep row-by-champion arrays small."""
        chunk_size = max(_CELLS_PER_CHUNK // max(len(self), 1), 1)
        return [
            slice(start, start + chunk_size)
            for start in range(0, num_rows or 1, chunk_size)
        ]

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """Map codes to matrix row indices. Raises `DataQualityError` for an unknown code."""
        rows = (
            codes - self.codes[0]
            if self._has_no_gaps
            else np.searchsorted(self.codes, codes)
        )
        unknown = codes[self.codes.take(rows, mode="clip") != codes]
        if unknown.size:
            raise DataQualityError(
                f"champion {unknown[0]} is not in the model's vocabulary"
            )
        return rows

    def contains_sql(self, expr: str) -> str:
        """Return a SQL predicate that checks whether `expr` is a known code."""
        if self._has_no_gaps:
            return f"{expr} >= {self.codes[0]} AND {expr} <= {self.codes[-1]}"
        return f"{expr} IN ({self._listed})" if len(self) else "false"

    def number_sql(self, expr: str) -> str:
        """Return SQL for the 1-based position of `expr`, which must be a known code."""
        if self._has_no_gaps:
            return f"int({expr} - ({self.codes[0]}) + 1)"
        return f"int(array_position(array({self._listed}), {expr}))"

    @property
    def _has_no_gaps(self) -> bool:
        return len(self) > 0 and int(self.codes[-1]) - int(self.codes[0]) + 1 == len(
            self
        )

    @property
    def _listed(self) -> str:
        return ", ".join(f"{code}L" for code in self.codes)


def read_vectors(df: DataFrame, column: str) -> tuple[ChampionIndex, np.ndarray]:
    """Collect champion embeddings and return their index and a float64 embedding matrix."""
    rows = collect_within_budget(df.select("champion_idx", column), "the vectors table")
    rows = rows.sort_by("champion_idx")
    index = ChampionIndex(
        rows["champion_idx"].to_numpy(), memory_budget(df.sparkSession)
    )
    return index, to_matrix(rows[column]).astype(float)
