"""A stored table maintained by a streaming query."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from draftlake.plans.workspace import is_local_mode
from draftlake.session import PARTITIONS_SETTING
from draftlake.sources.keyed_table import KeyedTable
from draftlake.sources.store import Store
from draftlake.sources.versions import Versioning

CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# Late rows are never dropped, so state never expires and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    CHANGELOG_SETTING: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise RocksDB preallocates megabytes of disk per partition at each start, even if empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Changelog checkpointing makes frequent commits cheap, but each start replays the log key by key
# from the last snapshot. An `availableNow` run may stop before Spark takes a snapshot, so save one
# per batch and then unload the executors' state stores, which a later run can't reuse.
CATCH_UP_SETTINGS = STATE_SETTINGS | {
    CHANGELOG_SETTING: "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """Applies each micro-batch of `changes` to a store exactly once, across restarts.

    `apply` receives a batch and commit metadata (`notes`) holding its batch ID. It must commit its
    tables and that metadata atomically, so that a batch replayed after a failure can be skipped.
    """

    store: Store
    changes: DataFrame
    apply: Callable[[DataFrame, dict], None]
    read: Callable[[], DataFrame]

    def start(self, state_partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the stream, passing extra keyword args to `DataStreamWriter.trigger`.

        `state_partitions` can't be changed after the first start, and state never expires, so
        allow one partition per few million keys over the stream's lifetime. It defaults to the
        session's initial shuffle partition count.
        """
        writer = (
            self.changes.writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
            .option("checkpointLocation", self.store.folder / "stream")
        )
        defaults = CATCH_UP_SETTINGS if trigger.get("availableNow") else STATE_SETTINGS
        with _apply_state_settings(
            self.changes.sparkSession, state_partitions, defaults
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.notes.get("batch_id", -1):
            self.apply(batch, {"batch_id": batch_id})
        else:
            # This batch is already committed, but Spark's state store must still advance.
            batch.write.format("noop").mode("append").save()


def live_aggregate(
    totals: DataFrame, key: Sequence[str], store: Store, name: str
) -> LiveTable:
    """Build a live table from a streaming aggregate, upserting only each batch's changed groups."""
    table = KeyedTable(store, name, Versioning(key, ["batch_id"], hidden=["batch_id"]))

    def process_batch(batch: DataFrame, notes: dict) -> None:
        table.merge(with_batch_id(batch, notes), notes=notes)

    return LiveTable(store, totals, process_batch, table.read)


def with_batch_id(batch: DataFrame, notes: dict) -> DataFrame:
    """Add a `batch_id` column so that later versions supersede earlier ones."""
    return batch.withColumn("batch_id", lit(notes["batch_id"]).cast("bigint"))


@contextmanager
def _apply_state_settings(
    spark: SparkSession, partitions: int | None, defaults: dict
) -> Iterator[None]:
    """Temporarily set the state partition count and apply `defaults` to unset session configs."""
    settings = {key: spark.conf.get(key, value) for key, value in defaults.items()}
    shuffle_setting = "spark.sql.shuffle.partitions"
    partitions = partitions or spark.conf.get(
        PARTITIONS_SETTING, spark.conf.get(shuffle_setting, None)
    )
    if partitions or is_local_mode(spark):
        # Each partition opens its own RocksDB instance, and Spark defaults to 200 partitions.
        settings[shuffle_setting] = str(
            partitions or spark.sparkContext.defaultParallelism
        )
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
