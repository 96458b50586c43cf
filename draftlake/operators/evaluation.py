"""Model evaluation metrics: accuracy, loss, calibration, ROC AUC and recommendation quality."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
)

from draftlake.conventions import EXAMPLE_COLUMNS, GAME_SIZE, TEAM_SIZE
from draftlake.functions.scores import log_loss, predicted_label, win_probability
from draftlake.functions.teams import as_set, subset_indices
from draftlake.models.arrays import chunks, from_matrix, to_matrix
from draftlake.models.base import WinModel
from draftlake.models.synergy import SynergyModel
from draftlake.operators.champion_stats import pick_and_win_aggregates, win_rate
from draftlake.operators.examples import BATCH_SIZE, is_well_formed
from draftlake.operators.games import all_champions, seat_won, explode_teams
from draftlake.operators.picks import union_sources
from draftlake.operators.scoring import predictions_by_model
from draftlake.plans.ranking import top_per_group
from draftlake.plans.workspace import materialize

LOGIT_DECIMALS = 9
BUCKETS_PER_LOGIT = 1_000


def compute_accuracy_and_loss(
    examples: DataFrame, models: dict[str, WinModel], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute accuracy (percent), mean loss and the share of Blue predictions per model and split.

    `batch_loss` is the unweighted mean over batches in id order, as reported by a training loop.
    Full batches have equal weight, so only the final partial batch has to be identified, which
    avoids a full sort.
    """
    inputs = examples.select("example_id", "split", *EXAMPLE_COLUMNS)
    totals = (
        predictions_by_model(inputs, models)
        .groupBy("model", "split")
        .agg(
            F.count("*").alias("examples"),
            count_if(col("predicted") == col("result_binary")).alias("correct"),
            F.sum("loss").alias("loss"),
            F.sum("predicted").alias("blue"),
        )
    )
    tail_examples = top_per_group(inputs, ["split"], [desc("example_id")], batch_size)
    tail_losses = (
        predictions_by_model(tail_examples, models)
        .groupBy("model", "split")
        .agg(sort_array(collect_list(struct("place", "loss")))["loss"].alias("last"))
    )
    count = col("examples")
    partial_size = (col("examples") % batch_size).cast("int")
    partial_loss = aggregate(
        F.slice("last", 1, partial_size), lit(0.0), lambda acc, x: acc + x
    )
    partial_mean = partial_loss / greatest(partial_size, lit(1))
    sum_of_batch_means = (col("loss") - partial_loss) / batch_size + partial_mean
    return totals.join(tail_losses, ["model", "split"]).select(
        "model",
        "split",
        "examples",
        (100 * col("correct") / count).alias("accuracy"),
        (col("loss") / count).alias("mean_loss"),
        (sum_of_batch_means / ceil(count / batch_size)).alias("batch_loss"),
        (col("blue") / count).alias("blue_share"),
    )


def compute_agreement_by_league(
    examples: DataFrame, synergy: WinModel, neural: WinModel
) -> DataFrame:
    """Count how often both models, only one or neither predict correctly, per split and league."""
    label = col("result_binary")
    synergy_correct = predicted_label(col("synergy_logit")) == label
    neural_correct = predicted_label(col("neural_logit")) == label
    return (
        examples.withColumns(
            {"synergy_logit": synergy.logit(), "neural_logit": neural.logit()}
        )
        .groupBy("split", "league")
        .agg(
            F.count("*").alias("examples"),
            count_if(synergy_correct & neural_correct).alias("both_right"),
            count_if(synergy_correct & ~neural_correct).alias("only_synergy"),
            count_if(~synergy_correct & neural_correct).alias("only_neural"),
            count_if(~synergy_correct & ~neural_correct).alias("both_wrong"),
            F.sum(label).alias("blue_wins"),
            avg(log_loss(col("synergy_logit"), label)).alias("synergy_loss"),
            avg(log_loss(col("neural_logit"), label)).alias("neural_loss"),
        )
    )


def evaluate_by_patch(games: DataFrame, models: dict[str, WinModel]) -> DataFrame:
    """Compute accuracy (percent), mean loss and `edge` per model and patch.

    `edge` is the accuracy gain, in percentage points, over the patch's majority-class baseline.
    Metrics cover only the `games` the model can score. Games with an out-of-vocabulary champion
    are counted in `unscored_games`.
    """
    games = materialize(games.select("patch", *EXAMPLE_COLUMNS))
    results = []
    for name, model in models.items():
        is_scorable = is_well_formed(model.index)
        results.append(predictions_by_model(games.filter(is_scorable), {name: model}))
        results.append(games.filter(~is_scorable).withColumn("model", lit(name)))
    num_scored = F.count("predicted")
    blue_wins = count_if(isnotnull("predicted") & (col("result_binary") == 1))
    num_correct = count_if(col("predicted") == col("result_binary"))
    gain_over_baseline = num_correct - greatest(blue_wins, num_scored - blue_wins)
    return (
        union_sources(*results)
        .groupBy("model", "patch")
        .agg(
            num_scored.alias("games"),
            (F.count("*") - num_scored).alias("unscored_games"),
            try_divide(100 * num_correct, num_scored).alias("accuracy"),
            avg("loss").alias("mean_loss"),
            try_divide(100 * gain_over_baseline, num_scored).alias("edge"),
        )
    )


def compute_calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted and observed Blue win rates in equal-width probability bins."""
    probability = col("probability")
    label = col("result_binary")
    bin_index = least(floor(bins * probability), lit(bins - 1)).cast("int")
    return predictions.groupBy("model", "split", bin_index.alias("bin")).agg(
        F.count("*").alias("examples"),
        avg(probability).alias("mean_probability"),
        avg(label).alias("blue_win_rate"),
        avg((probability - label) ** 2).alias("brier"),
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute exact ROC AUC: the probability that a Blue win has a higher logit than a Red win.

    Ties count as half. To avoid a cross join, wins are counted per logit and a cumulative sum gives
    the Red wins below each logit. The sum runs first within narrow buckets (at most a million
    distinct logits at nine decimals) and then across buckets, so no task sorts an entire split.
    """

    def with_red_wins_below(
        counts: DataFrame, partition_by: list[str], order_by: str
    ) -> DataFrame:
        running_total = F.sum("red_wins").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        )
        return counts.withColumn(
            "reds_below", (running_total - col("red_wins")).cast("double")
        )

    blue_wins = col("blue_wins")
    red_wins = col("red_wins")
    win_sums = [F.sum(blue_wins).alias("blue_wins"), F.sum(red_wins).alias("red_wins")]
    logit_counts = (
        predictions.groupBy(
            "model", "split", F.round("logit", LOGIT_DECIMALS).alias("logit")
        )
        .agg(
            count_if(col("result_binary") == 1).alias("blue_wins"),
            count_if(col("result_binary") == 0).alias("red_wins"),
        )
        .withColumn("band", rint(col("logit") * BUCKETS_PER_LOGIT))
    )
    bucket_counts = (
        with_red_wins_below(logit_counts, ["model", "split", "band"], "logit")
        .groupBy("model", "split", "band")
        .agg(
            *win_sums,
            F.sum(blue_wins * (col("reds_below") + red_wins / 2)).alias("ordered"),
        )
    )
    return (
        with_red_wins_below(bucket_counts, ["model", "split"], "band")
        .groupBy("model", "split")
        .agg(
            *win_sums,
            F.sum(col("ordered") + blue_wins * col("reds_below")).alias("ordered"),
        )
        .withColumn("auc", try_divide("ordered", blue_wins.cast("double") * red_wins))
        .drop("ordered")
    )


def compare_pair_win_rates(examples: DataFrame, model: SynergyModel) -> DataFrame:
    """Compute the observed win rate, predicted win rate and synergy score per teammate pair."""
    blue_win_prob = col("blue_chance")
    team_win_prob = when(col("side") == "Blue", blue_win_prob).otherwise(
        1 - blue_win_prob
    )
    return (
        explode_teams(
            examples.withColumn("blue_chance", win_probability(model.logit())),
            "blue_chance",
        )
        .withColumn("team", as_set("team"))
        .withColumn("places", explode(subset_indices("team", [2])))
        .groupBy(
            expr("team[places[0]] AS champion_a"), expr("team[places[1]] AS champion_b")
        )
        .agg(
            F.count("*").alias("teams"),
            (count_if("won") / F.count("*")).alias("observed_rate"),
            avg(team_win_prob).alias("predicted_rate"),
        )
        .withColumn("model_synergy", model.score(array("champion_a", "champion_b")))
    )


def compute_win_rates_by_advice_rank(
    examples: DataFrame, model: SynergyModel
) -> DataFrame:
    """Compute win rates of historical picks by their rank in the synergy recommendations."""
    return (
        examples.withColumn("ranks", _advice_ranks(model))
        .select(
            "split",
            "result_binary",
            posexplode_outer("ranks").alias("seat", "advice_rank"),
        )
        .withColumn("won", seat_won("seat"))
        .groupBy("split", "advice_rank")
        .agg(*pick_and_win_aggregates())
        .select("*", win_rate())
    )


def _advice_ranks(model: SynergyModel) -> Column:
    """Return the recommendation rank of each seat's pick.

    The rank is 1 plus the number of unpicked champions with higher synergy with the four teammates.
    """

    def compute_ranks(seats: np.ndarray) -> np.ndarray:
        ranks = np.empty(seats.shape, np.int32)
        for seat in range(GAME_SIZE):
            team = seats[:, :TEAM_SIZE] if seat < TEAM_SIZE else seats[:, TEAM_SIZE:]
            first_teammate, *other_teammates = np.delete(
                team, seat % TEAM_SIZE, axis=1
            ).T
            gains = model.pair_values[first_teammate]
            for teammate in other_teammates:
                gains += model.pair_values[teammate]
            picked_gain = np.take_along_axis(gains, seats[:, [seat]], axis=1)
            np.put_along_axis(gains, seats, -np.inf, axis=1)
            ranks[:, seat] = 1 + np.count_nonzero(gains > picked_gain, axis=1)
        return ranks

    @arrow_udf("array<int>")
    def advice_ranks_udf(champions: pa.Array) -> pa.Array:
        seats = model.index.rows(to_matrix(champions))
        return from_matrix(
            np.vstack([compute_ranks(seats[chunk]) for chunk in chunks(len(seats))])
        )

    return advice_ranks_udf(all_champions())
