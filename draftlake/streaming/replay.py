"""Stream data into a live table from an inbox directory or a stored table."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from draftlake.plans.sizing import broadcast_if_small
from draftlake.plans.slicing import cut, compute_range_boundaries
from draftlake.plans.workspace import materialize
from draftlake.sources.store import Store
from draftlake.sources.tables import SCHEMAS, read_table, table_path
from draftlake.streaming.live_table import LiveTable

MAX_FILES_PER_BATCH = 10_000
# By default Spark ignores a new file that is a week older than those it has read.
MAX_FILE_AGE = "36500d"
WAVES = 3

Consumer = Callable[[DataFrame], LiveTable]


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, or from directories that match a glob."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(path)


@dataclass(frozen=True)
class Feed:
    """Incrementally loads an input table into a live table. Later runs ingest only new files.

    With `in_place`, the table's directory is streamed directly, which suits a large or growing
    table. Otherwise rows from new files are copied to the store's inbox in `waves` chunks, in
    arrival order, and the stream is restarted for each, so even one file yields several batches.
    See `LiveTable.start` for `state_partitions`.
    """

    in_place: bool = False
    waves: int = WAVES
    state_partitions: int | None = None

    def run(
        self,
        base_dir: str,
        name: str,
        arrival_column: str,
        store: Store,
        consumer: Consumer,
    ) -> DataFrame:
        """Stream table `name` into the live table, ordering any chunks by `arrival_column`."""
        if "in_place" not in store.notes:
            store.commit(notes={"in_place": self.in_place})
        elif store.notes["in_place"] != self.in_place:
            raise ValueError(
                f"{store.folder.path} was started with in_place={not self.in_place}"
            )
        path = table_path(base_dir, name) if self.in_place else store.folder / "inbox/*"
        table = consumer(read_inbox(store.spark, path, SCHEMAS[name]))
        if self.in_place:
            table.catch_up(self.state_partitions)
        else:
            for _ in self._deliver(
                read_table(store.spark, base_dir, name), arrival_column, store
            ):
                table.catch_up(self.state_partitions)
        return table.read()

    def _deliver(
        self, df: DataFrame, arrival_column: str, store: Store
    ) -> Iterator[None]:
        """Resume the previous load in case it was interrupted, then load any new files.

        A load's file list and range boundaries are committed before its first chunk is written,
        so no row is delivered twice.
        """
        df = df.withColumn("file_path", col("_metadata.file_path"))
        files = df.select("file_path").distinct()
        last_load_id = store.notes.get("load", 0)
        if last_load_id:
            replayed_files = store.read("replayed_files")
            last_load_rows = _filter_by_files(
                df, replayed_files.filter(col("load") == last_load_id)
            )
            yield from _write_waves(
                cut(last_load_rows, arrival_column, store.notes["wave_cuts"]),
                store,
                last_load_id,
            )
            files = files.join(replayed_files, "file_path", "left_anti")
        files = materialize(files)
        if last_load_id and files.isEmpty():
            return
        new_rows = _filter_by_files(df, files)
        boundaries = compute_range_boundaries(new_rows, arrival_column, self.waves)
        store.commit(
            append={"replayed_files": files.withColumn("load", lit(last_load_id + 1))},
            notes={"load": last_load_id + 1, "wave_cuts": boundaries},
        )
        yield from _write_waves(
            cut(new_rows, arrival_column, boundaries), store, last_load_id + 1
        )


def _filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(files), "file_path", "left_semi").drop(
        "file_path"
    )


def _write_waves(
    chunks: Sequence[DataFrame], store: Store, load_id: int
) -> Iterator[None]:
    """Write each chunk to the inbox unless it already exists, yielding after each one."""
    for index, chunk in enumerate(chunks):
        name = f"load-{load_id}-wave-{index}"
        if not store.folder.exists(f"inbox/{name}"):
            staging_path = f"pending/{name}-{uuid.uuid4().hex}"
            chunk.write.parquet(store.folder / staging_path)
            store.folder.publish(staging_path, f"inbox/{name}")
        yield
