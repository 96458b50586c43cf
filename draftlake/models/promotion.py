"""Model promotion: decide whether a retrained model should replace the current one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from draftlake.conventions import EXAMPLE_COLUMNS, GAME_KEY, SPLITS
from draftlake.models.arrays import create_small_dataframe
from draftlake.models.base import WinModel
from draftlake.models.champion_index import ChampionIndex
from draftlake.operators.datasets import TEST_PERCENT
from draftlake.operators.examples import is_well_formed
from draftlake.operators.scoring import predictions_by_model
from draftlake.plans.ranking import with_row_number
from draftlake.plans.sizing import collect_bounded
from draftlake.plans.workspace import materialize

COMPARISON_SCHEMA = """
    model string, split string, games bigint, new_champion_games bigint,
    mean_loss double, accuracy double, chosen boolean"""


def split_by_time(games: DataFrame, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Assign the latest `test_percent` of detailed games, rounded down, to the test split."""
    examples = materialize(games.select(*GAME_KEY, "played_day", *EXAMPLE_COLUMNS))
    num_examples = examples.count()
    is_test = col("age_rank") > num_examples - test_percent * num_examples // 100
    ranked = with_row_number(examples, "age_rank", order=["played_day", *GAME_KEY])
    return ranked.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "age_rank"
    )


def select_best_model(
    examples: DataFrame,
    stored: WinModel,
    retrained: WinModel,
    previous_index: ChampionIndex,
) -> tuple[DataFrame, WinModel]:
    """Return per-split metrics for both models, along with the selected model.

    The retrained model is promoted only if its mean test loss is strictly lower.
    """
    models = {"stored": stored, "retrained": retrained}
    metrics = (
        predictions_by_model(examples, models)
        .groupBy("model", "split")
        .agg(
            count("*").alias("games"),
            count_if(~is_well_formed(previous_index)).alias("new_champion_games"),
            avg("loss").alias("mean_loss"),
            expr("100 * count_if(predicted = result_binary) / count(*) AS accuracy"),
        )
    )
    rows = collect_bounded(
        metrics, len(models) * len(SPLITS), "the comparison"
    ).to_pylist()
    losses = {row["model"]: row["mean_loss"] for row in rows if row["split"] == "test"}
    chosen = (
        "retrained" if losses and losses["retrained"] < losses["stored"] else "stored"
    )
    rows = [{**row, "chosen": row["model"] == chosen} for row in rows]
    return (
        create_small_dataframe(examples.sparkSession, rows, COMPARISON_SCHEMA),
        models[chosen],
    )
