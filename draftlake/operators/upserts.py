"""Persistent match tables, kept current by upserting corrections and refetched games."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from draftlake.conventions import GAME_KEY, MATCH_COLUMNS
from draftlake.operators.cleaning import CleanedGames, clean
from draftlake.operators.picks import standardize_ladder_picks, standardize_pro_picks
from draftlake.operators.vocabulary import Vocabulary
from draftlake.plans.sizing import broadcast_if_small
from draftlake.plans.slicing import cut, compute_range_boundaries
from draftlake.plans.workspace import materialize
from draftlake.sources.deliveries import (
    DELIVERY_ORDER_COLUMNS,
    ImportedFiles,
    delivered_records,
)
from draftlake.sources.feeds import PRO
from draftlake.sources.keyed_table import KeyedTable
from draftlake.sources.store import Store
from draftlake.sources.versions import Versioning


class ProMatchTable:
    """Tournament match table that keeps the latest valid delivery of each game."""

    def __init__(self, store: Store):
        versioning = Versioning(
            ["gameid"], DELIVERY_ORDER_COLUMNS, hidden=["source", "received_at"]
        )
        self.table = KeyedTable(store, "matches", versioning)

    def start_from(self, cleaned: CleanedGames) -> None:
        """Seed the table if it doesn't exist. Any delivery supersedes the seeded matches."""
        if self.table.name in self.table.store:
            return
        null_delivery_columns = {
            "received_at": lit(None).cast("timestamp"),
            "file_id": lit(None).cast("bigint"),
        }
        self.table.merge(
            cleaned.matches.withColumns(null_delivery_columns),
            replace=cleaned.companions(),
        )

    def merge_files(self, files: DataFrame, vocabulary: Vocabulary) -> None:
        """Upsert the valid games from delivered files and quarantine everything else.

        Files are recorded in `merged_files` in the same commit, so they are never reprocessed.
        """
        files = files.filter(col("feed") == PRO)
        if "merged_files" in self.table.store:
            merged_files = broadcast_if_small(self.table.store.read("merged_files"))
            files = files.join(merged_files, "file_id", "left_anti")
        imported = ImportedFiles.parse(delivered_records(files))
        cleaned = clean(
            standardize_pro_picks(imported.pro_picks),
            vocabulary,
            within=DELIVERY_ORDER_COLUMNS,
        )
        audit_tables = {
            **imported.quarantine(),
            "rejected_deliveries": cleaned.rejected,
            "merged_files": files.select("file_id"),
        }
        latest_matches = self.table.versioning.newest(cleaned.matches)
        self.table.merge(
            latest_matches.select(*GAME_KEY, *MATCH_COLUMNS, *DELIVERY_ORDER_COLUMNS),
            append=audit_tables,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LadderMatchTable:
    """Ladder match table that keeps the latest valid fetch of each game."""

    def __init__(self, store: Store):
        self.table = KeyedTable(
            store, "matches", Versioning(["region", "gameid"], ["fetched_at"])
        )

    def merge_fetches(
        self, raw_picks: DataFrame, vocabulary: Vocabulary, num_batches: int = 1
    ) -> None:
        """Upsert the games from complete fetches and quarantine the invalid fetches.

        The picks are cleaned once and merged in up to `num_batches` consecutive time ranges, with
        one commit per batch. Rows already in the table or its quarantine are not written again.
        """
        cleaned = clean(
            standardize_ladder_picks(raw_picks), vocabulary, within=["fetched_at"]
        )
        region = col("source").alias("region")
        valid = cleaned.matches.select(region, "gameid", *MATCH_COLUMNS, "fetched_at")
        valid, rejected = materialize(valid), cleaned.rejected
        if self.table.name in self.table.store:
            valid = materialize(self.table.outranking(valid))
            rejected = rejected.subtract(self.rejected())
        boundaries = compute_range_boundaries(valid, "fetched_at", num_batches)
        batches = [
            cut(df, "fetched_at", boundaries) for df in (valid, materialize(rejected))
        ]
        for valid_batch, rejected_batch in zip(*batches):
            self.table.merge(
                self.table.versioning.newest(valid_batch),
                {"rejected_fetches": rejected_batch},
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def rejected(self) -> DataFrame:
        """Return the quarantined fetches. Each appears once, even if it was merged repeatedly."""
        return self.table.store.read("rejected_fetches")
