"""A directory of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before it writes the new one, so a job that fails midway
leaves nothing to read. Here every write goes to a new directory under `data/`, called a part, and
a numbered JSON manifest under `commits/`, written last, lists the parts of each table. Readers
use the latest manifest. Nothing is ever deleted. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from draftlake.plans.workspace import new_scratch_path
from draftlake.sources.filesystem import Folder
from draftlake.sources.versions import Versioning

Tables = Mapping[str, DataFrame]

PARTS_PER_TIER = 32


class Store:
    """Named tables under `path`, or under a new directory in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "draftlake"))
        commits = self.folder.names("commits")
        self._last_commit = max(
            (int(name.removesuffix(".json")) for name in commits), default=0
        )

    def __contains__(self, name: str) -> bool:
        return self.part_count(name) > 0

    @property
    def notes(self) -> dict:
        """Small JSON metadata values committed with the tables, such as the last batch applied."""
        return self._manifest()["notes"]

    def read(self, name: str) -> DataFrame:
        """Read a table's latest snapshot. For a versioned table, return only the current rows."""
        versioning = self._versioning(name)
        if versioning is None:
            return self.read_parts(name)
        return versioning.visible(self.read_current_versions(name))

    def read_current_versions(self, name: str) -> DataFrame:
        """Read the latest version of each key in a versioned table, including tombstones."""
        base = self.read_parts(name, slice(1))
        if self.part_count(name) == 1:
            return base
        return self._versioning(name).settled(
            base, self.read_parts(name, slice(1, None))
        )

    def read_parts(self, name: str, parts: slice = slice(None)) -> DataFrame:
        """Read all or a slice of a table's parts (oldest first) without resolving row versions."""
        tables = self._manifest()["tables"]
        if name not in tables:
            raise KeyError(f"no table {name!r} in {self.folder.path}")
        schema = StructType.fromJson(tables[name]["schema"])
        paths = [self.folder / f"data/{part}" for part in tables[name]["parts"][parts]]
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def part_count(self, name: str) -> int:
        """Return the number of parts in a table, or 0 if the table doesn't exist."""
        return len(self._manifest()["tables"].get(name, {}).get("parts", ()))

    def part_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each of a table's parts, oldest first."""
        parts = self._manifest()["tables"][name]["parts"]
        return [self.folder.size(f"data/{part}") for part in parts]

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace one table and read it back."""
        self.commit(replace={name: df}, partition_by={name: partition_by})
        return self.read(name)

    def commit(
        self,
        replace: Tables | None = None,
        append: Tables | None = None,
        partition_by: Mapping[str, str | None] | None = None,
        notes: Mapping | None = None,
        versioned: Mapping[str, Versioning] | None = None,
    ) -> None:
        """Atomically replace some tables and append to others, leaving the rest unchanged.

        `partition_by` maps tables to partition columns; use it only for tables never appended to.
        `versioned` records each table's versioning rules so that any reader can apply them.
        """
        append = append or {}
        partition_by = partition_by or {}
        manifest = self._manifest()
        commit_id = self._last_commit + 1
        tables = manifest["tables"]
        attempt_id = f"{commit_id:010d}-{uuid.uuid4().hex[:12]}"
        writes = []
        for name, df in {**(replace or {}), **append}.items():
            retained_parts, append_count = [], 0
            if name in append and name in tables:
                retained_parts = tables[name]["parts"]
                append_count = tables[name]["appends"] + 1
                if num_to_compact := _count_parts_to_compact(append_count):
                    df = df.unionByName(
                        self.read_parts(name, slice(-num_to_compact, None))
                    )
                    retained_parts = retained_parts[:-num_to_compact]
            part = f"{name}-{attempt_id}"
            schema = df.schema.jsonValue()
            tables[name] = {
                "schema": schema,
                "parts": [*retained_parts, part],
                "appends": append_count,
            }
            if versioned and name in versioned:
                tables[name]["versioning"] = asdict(versioned[name])
            path = self.folder / f"data/{part}"
            writes.append(
                partial(df.write.parquet, path, partitionBy=partition_by.get(name))
            )
        self._run_together(writes)
        manifest["notes"].update(notes or {})
        self.folder.write_text(f"pending/{attempt_id}.json", json.dumps(manifest))
        self.folder.publish(f"pending/{attempt_id}.json", _manifest_name(commit_id))

    def superseded_paths(self) -> list[str]:
        """List data directories that no current table references, for retention cleanup."""
        active_parts = {
            part
            for table in self._manifest()["tables"].values()
            for part in table["parts"]
        }
        parts = self.folder.names("data")
        return [
            self.folder / f"data/{part}" for part in parts if part not in active_parts
        ]

    def _manifest(self) -> dict:
        while self.folder.exists(_manifest_name(self._last_commit + 1)):
            self._last_commit += 1
        if not self._last_commit:
            return {"tables": {}, "notes": {}}
        return json.loads(self.folder.read_text(_manifest_name(self._last_commit)))

    def _versioning(self, name: str) -> Versioning | None:
        config = self._manifest()["tables"].get(name, {}).get("versioning")
        return Versioning(**config) if config else None

    def _run_together(self, writes: Iterable[Callable[[], None]]) -> None:
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write))
                for write in writes
            ]
        for future in futures:
            future.result()


def _manifest_name(commit_id: int) -> str:
    return f"commits/{commit_id:010d}.json"


def _count_parts_to_compact(append_count: int) -> int:
    """Return how many of the most recent parts to compact into a table's n-th append.

    Compaction is tiered: each full tier merges into one part of the next, so the part count and
    write amplification grow only logarithmically. A table's first part is never rewritten.
    """
    quotient, remainder = divmod(append_count, PARTS_PER_TIER)
    return 0 if remainder else PARTS_PER_TIER - 1 + _count_parts_to_compact(quotient)
