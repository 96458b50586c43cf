"""Streaming ingestion of labelled games from delivered CSV files."""

from pyspark.sql import DataFrame

from draftlake.operators.cleaning import clean
from draftlake.operators.delivered_games import delivered_picks
from draftlake.operators.vocabulary import Vocabulary
from draftlake.sources.deliveries import ImportedFiles, delivered_records
from draftlake.sources.store import Store
from draftlake.streaming.live_table import LiveTable


def live_delivered_matches(
    files: DataFrame, vocabulary: Vocabulary, store: Store
) -> LiveTable:
    """Build a live table that atomically appends each file's valid games and quarantined data.

    A game never spans files, so the stream is stateless.
    """

    def process_batch(batch: DataFrame, notes: dict) -> None:
        imported = ImportedFiles.parse(delivered_records(batch))
        cleaned = clean(delivered_picks(imported), vocabulary, within=["file_id"])
        tables = {
            "matches": cleaned.matches,
            "rejected_games": cleaned.rejected,
            **imported.quarantine(),
        }
        store.commit(append=tables, notes=notes)

    return LiveTable(store, files, process_batch, lambda: store.read("matches"))
