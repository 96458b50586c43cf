"""Assemble ladder games from out-of-order and arbitrarily late picks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    expr,
    from_csv,
    lit,
    min_by,
    sort_array,
    transform,
    unix_micros,
    when,
)

from draftlake.conventions import GAME_SIZE
from draftlake.functions.dates import utc_day, week_start
from draftlake.models.base import WinModel
from draftlake.operators.examples import is_well_formed
from draftlake.operators.games import (
    game_rejection_reason,
    game_count_aggregates,
    match_columns,
)
from draftlake.operators.picks import union_sources, standardize_ladder_picks
from draftlake.operators.scoring import with_prediction
from draftlake.operators.vocabulary import Vocabulary
from draftlake.plans.workspace import materialize
from draftlake.sources.keyed_table import KeyedTable
from draftlake.sources.store import Store
from draftlake.sources.versions import Versioning
from draftlake.streaming.live_table import LiveTable, with_batch_id

GAME_KEY = ("region", "gameid")
PICK_SCHEMA = "is_red boolean, line_no bigint, champion_idx bigint"
VERSIONING = Versioning(
    GAME_KEY, ["batch_id"], withdrawn="withdrawn", hidden=["batch_id"]
)
# The sketch is exact up to this many distinct items, which leaves headroom over a complete game.
TRACKED_ITEMS = 2 * GAME_SIZE


def stream_game_changes(
    raw: DataFrame, vocabulary: Vocabulary, **extra_aggs: Column
) -> DataFrame:
    """Emit a row when a game becomes valid, and a `withdrawn` tombstone when it has too many rows.

    A game's state is a few counters and a frequent-items sketch of its picks, which Spark partially
    aggregates before the shuffle. The sketch is exact until its capacity is exceeded, and by then
    the game is invalid. Unlike `collect_list`, it keeps state bounded even if rows for one game ID
    arrive indefinitely. `extra_aggs` maps output column names to additional aggregates.
    """
    pick_csv = concat_ws(",", ~col("is_blue"), "line_no", "champion_idx")
    picks = transform("picks", lambda entry: from_csv(entry["item"], PICK_SCHEMA))
    is_valid = game_rejection_reason().isNull()
    has_extra_rows = col("game_rows") > GAME_SIZE
    return (
        vocabulary.encode(standardize_ladder_picks(raw))
        .withColumn("pick", pick_csv)
        .groupBy(col("source").alias("region"), "gameid", "league")
        .agg(
            *game_count_aggregates(),
            lit(False).alias("mixed_leagues"),
            expr(f"approx_top_k(pick, {GAME_SIZE}, {TRACKED_ITEMS})").alias("picks"),
            *[agg.alias(name) for name, agg in extra_aggs.items()],
        )
        .filter(is_valid | has_extra_rows)
        .withColumn("champions", when(is_valid, sort_array(picks)["champion_idx"]))
        .select(
            *GAME_KEY, *match_columns(), *extra_aggs, has_extra_rows.alias("withdrawn")
        )
    )


def live_matches(raw: DataFrame, vocabulary: Vocabulary, store: Store) -> LiveTable:
    """Build a live table of valid ladder games, inserted at ten rows and retracted at eleven."""
    games = KeyedTable(store, "matches", VERSIONING)

    def process_batch(batch: DataFrame, notes: dict) -> None:
        games.merge(with_batch_id(batch, notes), notes=notes)

    return LiveTable(
        store, stream_game_changes(raw, vocabulary), process_batch, games.read
    )


def live_model_metrics(
    raw: DataFrame, vocabulary: Vocabulary, model: WinModel, store: Store
) -> LiveTable:
    """Build a live table of model accuracy and loss on valid ladder games, per region and week.

    Each game is scored once and its score is stored, so a retraction subtracts exactly what the
    game contributed. Weekly totals are updated incrementally. Games with a champion newer than
    the model can't be scored; the `unscored_games` table counts them per week.

    A game's state also counts its rows per batch. This identifies the batch in which a complete
    game first received extra rows, and limits the stored score lookup to a few batches.
    """
    scores = KeyedTable(store, "game_scores", VERSIONING)
    group_key = ["region", "week_start"]
    metrics = ["games", "unscored_games", "correct", "loss"]
    changes = stream_game_changes(
        raw.withColumn("batch_time", unix_micros(current_timestamp())),
        vocabulary,
        week_start=week_start(min_by(utc_day("played_at"), "line_no")),
        batch_time=F.max("batch_time"),
        batches=expr(f"approx_top_k(batch_time, {TRACKED_ITEMS}, {TRACKED_ITEMS})"),
        rows_in=count("*"),
    )
    is_scorable = is_well_formed(model.index)
    was_complete = expr(
        f"exists(batches, batch -> rows_in - batch.count = {GAME_SIZE})"
    )

    def process_batch(batch: DataFrame, notes: dict) -> None:
        batch = materialize(batch)
        retractions = batch.filter("withdrawn")
        valid = batch.filter("NOT withdrawn")
        common_columns = [*GAME_KEY, "withdrawn", "batch_time"]
        scored = with_prediction(valid.filter(is_scorable), model.logit()).selectExpr(
            *common_columns,
            "week_start",
            "1 AS games",
            "int(predicted = result_binary) AS correct",
            "loss",
        )
        unscored = valid.filter(~is_scorable)
        inserts = union_sources(
            scored,
            unscored.selectExpr(*common_columns, "week_start", "1 AS unscored_games"),
        )
        contributions = [inserts]
        if "weekly_totals" in store:
            contributions.append(store.read("weekly_totals"))
            if (
                batch_times := retractions.selectExpr("explode(batches.item)")
                .distinct()
                .collect()
            ):
                scan_filter = col("batch_time").isin([time for (time,) in batch_times])
                prior_scores = scores.lookup(retractions, scan_filter).filter(
                    "NOT withdrawn"
                )
                contributions.append(
                    prior_scores.withColumns({name: -col(name) for name in metrics})
                )
        totals = materialize(
            union_sources(*contributions)
            .groupBy(*group_key)
            .agg(*[F.sum(name).alias(name) for name in metrics])
        )
        reports = {
            "weekly_totals": totals,
            "weekly_metrics": totals.filter("games > 0").selectExpr(
                *group_key,
                "games",
                "correct",
                "100 * correct / games AS accuracy",
                "loss / games AS mean_loss",
            ),
            "unscored_games": totals.filter("unscored_games > 0").select(
                *group_key, "unscored_games"
            ),
        }
        versions = with_batch_id(
            union_sources(inserts, retractions.select(*common_columns)), notes
        )
        scores.merge(versions, replace=reports, notes=notes)

    changes = changes.filter(~col("withdrawn") | was_complete)
    return LiveTable(
        store, changes, process_batch, lambda: store.read("weekly_metrics")
    )
