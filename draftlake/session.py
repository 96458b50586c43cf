"""Build a SparkSession with the configuration the jobs are tuned for."""

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from draftlake.sources.filesystem import Folder
from draftlake.sources.tables import SCHEMAS

PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# A pick row is about ten times larger in a shuffle than in Parquet.
INPUT_BYTES_PER_PARTITION = 32 * 1024 * 1024
MAX_PARTITIONS = 100_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their generated code; these two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "draftlake",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set, else as spark-submit sets."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.sql.shuffle.partitions": str(local_cores),
                "spark.driver.memory": "4g",
                # Throughput matters more than GC pause time for batch jobs.
                "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
                # Allow files of a few megabytes to be scanned in parallel.
                "spark.sql.files.openCostInBytes": "256k",
                "spark.ui.showConsoleProgress": "false",
            }
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(PARTITIONS_SETTING, default_partitions))


def configure_shuffle_partitions(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Scale up the initial shuffle partition count for the input size, unless it is already set.

    Adaptive query execution coalesces the partitions of stages that turn out to be small.
    """
    if spark.conf.get(PARTITIONS_SETTING, None) is not None:
        return
    folder = Folder(spark, data_dir)
    target_partitions = (
        sum(folder.size(f"{name}.parquet") for name in tables)
        // INPUT_BYTES_PER_PARTITION
    )
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if min(target_partitions, MAX_PARTITIONS) > default_partitions:
        spark.conf.set(PARTITIONS_SETTING, min(target_partitions, MAX_PARTITIONS))
