"""Merge-on-read rules that resolve appended row versions to one current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc_nulls_last, struct

from draftlake.plans.ranking import top_per_group
from draftlake.plans.sizing import broadcast_if_small, fits_broadcast


@dataclass(frozen=True)
class Versioning:
    """Versioning rules: for each key, the row with the highest `precedence` values is current.

    Null has the lowest precedence. `withdrawn` names a tombstone flag that marks a key as deleted
    when set on its current version. The `hidden` columns are internal and dropped on read.
    """

    key: Sequence[str]
    precedence: Sequence[str]
    withdrawn: str | None = None
    hidden: Sequence[str] = ()

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the highest-precedence version of each key."""
        order = [desc_nulls_last(column) for column in self.precedence]
        return top_per_group(versions, self.key, order, 1, "_place").drop("_place")

    def settled(self, base: DataFrame, deltas: DataFrame) -> DataFrame:
        """Merge `deltas` into `base` (one row per key), keeping the latest version of each key.

        Avoids shuffling all of `base` when the changed keys are small enough to broadcast.
        """
        changed_keys = self._keys(deltas)
        if not fits_broadcast(changed_keys):
            return self.newest(base.unionByName(deltas))
        changed_keys = broadcast(changed_keys)
        candidates = self._join(base, changed_keys, "left_semi").unionByName(deltas)
        return self._join(base, changed_keys, "left_anti").unionByName(
            self.newest(candidates)
        )

    def visible(self, current: DataFrame) -> DataFrame:
        """Drop tombstones and internal columns from the current versions."""
        if self.withdrawn:
            current = current.filter(~col(self.withdrawn)).drop(self.withdrawn)
        return current.drop(*self.hidden)

    def with_keys_of(self, versions: DataFrame, df: DataFrame) -> DataFrame:
        """Return the versions whose key occurs in `df`."""
        return self._join(versions, broadcast_if_small(self._keys(df)), "left_semi")

    def _keys(self, df: DataFrame) -> DataFrame:
        # Wrapping the join key in a struct makes the comparison null-safe.
        return df.select(struct(*self.key).alias("_key"))

    def _join(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return df.join(keys, struct(*self.key) == col("_key"), how)
