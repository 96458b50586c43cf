"""Short training runs for hyperparameter search and fine-tuning."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame

from draftlake.conventions import SPLITS
from draftlake.models.arrays import create_small_dataframe
from draftlake.models.champion_index import ChampionIndex
from draftlake.models.packed_games import PackedGames
from draftlake.models.synergy import SynergyModel
from draftlake.models.trainee import Settings, Trainee
from draftlake.models.training import (
    Schedule,
    Training,
    split_metrics,
    sweep,
    take_step,
)
from draftlake.sources.store import Store

FINE_TUNING_SCHEMA = (
    "step int, split string, examples bigint, loss double, accuracy double"
)
SEARCH_SCHEMA = """
    dims int, decay string, train_examples bigint, test_examples bigint,
    train_loss double, test_loss double, test_accuracy double, is_best boolean"""


def fine_tune(
    games: PackedGames, trainee: Trainee, steps: int, seed: int = 0
) -> DataFrame:
    """Run full-batch training steps and return both splits' metrics before and after each step."""
    trainees, history = {"tuned": trainee}, []
    has_dropout = bool(trainee.origin.get("dropout"))
    for step in range(steps + 1):
        batch = 0 if step < steps else None
        # Without dropout, the gradient pass also produces the train split's metrics.
        eval_splits = SPLITS if has_dropout or batch is None else ["test"]
        totals = sweep(games, trainees, Schedule(seed=seed), step, batch, eval_splits)
        if "tuned/batch" in totals:
            totals.setdefault("tuned/train", totals["tuned/batch"])
        for split, metrics in split_metrics(totals, "tuned").items():
            history.append({"step": step, "split": split, **metrics})
        take_step(trainees, totals)
    return create_small_dataframe(games.spark, history, FINE_TUNING_SCHEMA)


def grid_search_synergy(
    games: PackedGames,
    index: ChampionIndex,
    dims: Sequence[int],
    decays: Sequence[float],
    settings: Settings,
    schedule: Schedule,
    store: Store,
) -> tuple[DataFrame, Trainee | None]:
    """Grid search embedding dimension and weight decay; return the results and the best trainee.

    All combinations share the same passes over the data. The lowest test loss is selected, and
    ties go to the simpler model: fewer dimensions, then higher weight decay. If either split is
    empty, returns an empty DataFrame and None.
    """
    simplest_first = product(sorted(dims), sorted(decays, reverse=True))
    grid = {f"dims={dim},decay={decay}": (dim, decay) for dim, decay in simplest_first}
    trainees = {
        name: Trainee(
            SynergyModel.random(index, schedule.seed, dim),
            replace(settings, weight_decay=decay),
        )
        for name, (dim, decay) in grid.items()
    }
    Training(games, trainees, store, schedule).run()

    totals = sweep(
        games, trainees, schedule, schedule.epochs, batch=None, evaluate=SPLITS
    )
    results = {}
    for name, (dim, decay) in grid.items():
        metrics = split_metrics(totals, name)
        if len(metrics) == len(SPLITS):
            flattened = {
                f"{s}_{key}": value for s in SPLITS for key, value in metrics[s].items()
            }
            results[name] = {"dims": dim, "decay": str(decay), **flattened}
    best_name = min(results, key=lambda name: results[name]["test_loss"], default=None)
    rows = [
        {**result, "is_best": name == best_name} for name, result in results.items()
    ]
    return create_small_dataframe(games.spark, rows, SEARCH_SCHEMA), trainees.get(
        best_name
    )
