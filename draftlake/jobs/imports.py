"""Jobs that ingest delivered CSV files and upsert corrections into stored matches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from draftlake.jobs.inputs import Inputs
from draftlake.operators.cleaning import clean_pro
from draftlake.operators.delivered_games import (
    get_latest_delivered_games,
    compute_patch_position_rates,
)
from draftlake.operators.games import explode_picks
from draftlake.operators.quality import require_empty
from draftlake.operators.upserts import LadderMatchTable, ProMatchTable
from draftlake.operators.vocabulary import Vocabulary
from draftlake.plans.workspace import materialize
from draftlake.sources import deliveries
from draftlake.sources.csv_files import Paths
from draftlake.sources.deliveries import ImportedFiles, delivered_records
from draftlake.sources.feeds import PRO
from draftlake.sources.store import Store


def pro_csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read delivered tournament CSV files into typed picks, dropping incomplete rows.

    Writes `picks`, `rejected_files` and `malformed_records`.
    """
    imported = ImportedFiles.parse(_read_records(spark, data_dir, f"feed = '{PRO}'"))
    return _write_import_tables(imported.pro_picks, imported, Store(spark, output_dir))


def ladder_csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read delivered ladder CSV files into typed picks, regardless of column order.

    Writes `picks` (partitioned by region), `rejected_files` and `malformed_records`.
    """
    imported = ImportedFiles.parse(_read_records(spark, data_dir, f"feed != '{PRO}'"))
    return _write_import_tables(
        imported.ladder_picks, imported, Store(spark, output_dir), partition_by="region"
    )


def csv_full_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    csv_files: Mapping[str, Paths] | None = None,
) -> DataFrame:
    """Load all columns of every delivered CSV file, with an audit status per file and record.

    Returns one row per file (record 0) and one per data record of an accepted file. Writes these
    to `records`, where `values['name']` accesses any column, and writes `record_counts` per file
    and status. With `strict`, a rejected file or a malformed record fails the job.
    `csv_files` maps each feed to the files to read instead of the deliveries table.
    """
    audit_df = deliveries.build_record_audit(
        Inputs(spark, data_dir).delivered_records(csv_files)
    )
    audit_df = materialize(audit_df)
    store = Store(spark, output_dir)
    if strict:
        quarantined_df = audit_df.filter(deliveries.is_quarantined()).drop(
            "fields", "values"
        )
        require_empty(quarantined_df, "rejected files or malformed records")
    record_counts = audit_df.groupBy("file_id", "file_path", "feed", "status").agg(
        count_if(col("record_no") > 0).alias("records")
    )
    store.commit({"records": audit_df, "record_counts": record_counts})
    return store.read("records").select(
        "file_id", "record_no", "feed", "status", "fields"
    )


def csv_to_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: Mapping[str, Paths] | None = None,
) -> DataFrame:
    """Compute champion statistics per source, patch and position from delivered CSV files.

    Games are deduplicated, keeping the latest valid delivery. Writes `statistics`, `picks`,
    `games` and the quarantine tables in one commit; pass the `output_dir` as `games_dir` to run
    any other statistics job on these games. See `csv_full_import` for `csv_files`.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    cleaned = get_latest_delivered_games(
        inputs.delivered_records(csv_files), inputs.vocabulary
    )
    games = materialize(cleaned.matches)
    tables = {
        "games": games,
        "picks": explode_picks(games),
        "statistics": compute_patch_position_rates(games),
    }
    store.commit({**tables, **cleaned.companions()})
    return store.read("statistics")


def infer_ladder_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered ladder file to reveal schema drift.

    A column's type is 'empty', or the first of 'boolean', 'integer', 'float' and 'string' that
    fits all its values. Rejected files are excluded.
    """
    return deliveries.infer_column_types(
        _read_records(spark, data_dir, f"feed != '{PRO}'")
    )


def pro_matches_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered tournament files, including corrections, into the stored matches.

    The table is initialized from the cleaned tournament picks. The most recently received delivery
    takes precedence, with ties broken by the highest file id. Invalid deliveries are not applied.
    """
    inputs = Inputs(spark, data_dir)
    vocabulary = Vocabulary(inputs.table("champions"))
    table = ProMatchTable(Store(spark, output_dir))
    table.start_from(clean_pro(inputs.table("pro_picks"), vocabulary))
    table.merge_files(inputs.table("delivered_files"), vocabulary)
    return table.read()


def ladder_refetch_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert refetched games into the stored ladder matches, keeping the latest valid fetch.

    Fetches are merged in `loads` consecutive time ranges, each with its own commit. Reruns are
    idempotent: they add no rows to the table or to its quarantine table, `rejected_fetches`.
    """
    inputs = Inputs(spark, data_dir)
    table = LadderMatchTable(Store(spark, output_dir))
    table.merge_fetches(inputs.table("ladder_picks"), inputs.vocabulary, loads)
    return table.read()


def _read_records(spark: SparkSession, data_dir: str, of_feeds: str) -> DataFrame:
    return delivered_records(
        Inputs(spark, data_dir).table("delivered_files").filter(of_feeds)
    )


def _write_import_tables(
    picks: DataFrame,
    imported: ImportedFiles,
    store: Store,
    partition_by: str | None = None,
) -> DataFrame:
    picks = picks.withColumnRenamed("line_no", "record_no").drop("received_at")
    store.commit(
        {"picks": picks, **imported.quarantine()}, partition_by={"picks": partition_by}
    )
    return store.read("picks")
