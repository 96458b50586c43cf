"""Generate synergy suggestions for a stream of draft requests."""

from pyspark.sql import DataFrame

from draftlake.models.synergy import SynergyModel
from draftlake.operators.advice import synergy_picks
from draftlake.sources.store import Store
from draftlake.streaming.live_table import LiveTable


def live_suggestions(
    requests: DataFrame, model: SynergyModel, store: Store
) -> LiveTable:
    """Build a live table of suggestions. Its only state is the request IDs used to deduplicate."""

    def process_batch(batch: DataFrame, notes: dict) -> None:
        store.commit(append={"suggestions": batch}, notes=notes)

    suggestions = synergy_picks(requests, model)
    return LiveTable(
        store, suggestions, process_batch, lambda: store.read("suggestions")
    )
