"""A merge-on-read table with one current row per key, supporting upserts without a full rewrite."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from draftlake.sources.store import Store, Tables
from draftlake.sources.versions import Versioning

# Deltas below this total size are resolved with a broadcast join and never trigger compaction.
MIN_COMPACTION_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class KeyedTable:
    """A table where merges append row versions and `Store.read` resolves the current one per key.

    Merges are therefore idempotent and order-independent, and their cost scales with the changes.
    """

    store: Store
    name: str
    versioning: Versioning

    def merge(
        self,
        updates: DataFrame,
        append: Tables | None = None,
        replace: Tables | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert `updates` (one row per key), writing any other tables in the same commit.

        The table is compacted once its deltas are larger than its base part, which bounds write
        amplification by a constant factor.
        """
        tables = {self.name: updates, **(append or {})}
        versioned = {self.name: self.versioning}
        self.store.commit(replace, tables, notes=notes, versioned=versioned)
        base_size, *delta_sizes = self.store.part_sizes(self.name)
        if sum(delta_sizes) > max(base_size, MIN_COMPACTION_BYTES):
            self.compact()

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.store.read(self.name)

    def lookup(self, df: DataFrame, scan_filter: Column | None = None) -> DataFrame:
        """Return the latest stored version of each key in `df`, including hidden columns.

        `scan_filter` prunes the scan and must be true for those versions.
        """
        versions = self.store.read_parts(self.name)
        versions = versions if scan_filter is None else versions.filter(scan_filter)
        return self.versioning.newest(self.versioning.with_keys_of(versions, df))

    def outranking(self, updates: DataFrame) -> DataFrame:
        """Return the `updates` that have a new key or supersede the stored version."""
        if self.name not in self.store:
            return updates
        key = struct(*self.versioning.key)
        rank = struct(*self.versioning.precedence)
        stored = self.lookup(updates).select(key.alias("_key"), rank.alias("_rank"))
        return updates.join(
            stored, (key == col("_key")) & (rank <= col("_rank")), "left_anti"
        )

    def compact(self) -> None:
        """Rewrite the table, keeping only the current version of each key."""
        current = {self.name: self.store.read_current_versions(self.name)}
        self.store.commit(replace=current, versioned={self.name: self.versioning})
