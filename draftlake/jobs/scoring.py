"""Jobs that score the saved examples with the stored models, and evaluate those models.

Pass a training job's `output_dir` as `model_dir` to use its models instead. Pass a dataset job's
`output_dir` as `dataset_dir` to score its splits instead of the saved examples.
"""

from pyspark.sql import DataFrame, SparkSession

from draftlake.jobs.inputs import Inputs
from draftlake.models.champion_index import ChampionIndex
from draftlake.operators import evaluation, scoring
from draftlake.operators.examples import filter_valid_examples

EXAMPLE = ("example_id", "split", "result_binary")
PREDICTION = ("logit", "probability", "predicted", "loss")


def synergy_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Score every saved game with the stored synergy model.

    A team's score comes from the pairwise dot products of its champion vectors, and the `logit` is
    Blue's score minus Red's. Malformed examples and unknown splits are excluded.
    """
    inputs = Inputs(spark, data_dir, model_dir, dataset_dir=dataset_dir)
    model = inputs.synergy_model
    predictions = scoring.with_synergy_prediction(inputs.examples_for(model), model)
    return predictions.select(*EXAMPLE, "blue_score", "red_score", *PREDICTION)


def neural_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Score every saved game with the stored neural model.

    The network takes the ten picks in slot order, so unlike the synergy model it can distinguish
    sides and slots. Returns the `logit`, Blue's win `probability`, the predicted label and the loss.
    """
    inputs = Inputs(spark, data_dir, model_dir, dataset_dir=dataset_dir)
    model = inputs.neural_model
    predictions = scoring.with_prediction(inputs.examples_for(model), model.logit())
    return predictions.select(*EXAMPLE, *PREDICTION)


def draft_features(
    spark: SparkSession, data_dir: str, dataset_dir: str | None = None
) -> DataFrame:
    """Return the neural model's feature vector and the label for each saved game.

    `features` concatenates the ten champion vectors, Blue's first, for use in other models.
    """
    inputs = Inputs(spark, data_dir, dataset_dir=dataset_dir)
    vectors = inputs.table("champion_vectors")
    examples = filter_valid_examples(inputs.all_examples(), ChampionIndex.of(vectors))
    return scoring.with_features(examples, vectors).select(*EXAMPLE, "features")


def neural_side_swap(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Score each game as played and side-swapped, to separate draft strength from side advantage.

    `side_free` is the Blue team's mean win probability over both sides under the neural model, and
    `side_decides` flags drafts whose predicted winner changes when the sides are swapped.
    """
    inputs = Inputs(spark, data_dir, model_dir, dataset_dir=dataset_dir)
    return scoring.from_both_sides(
        inputs.examples_for(inputs.neural_model), inputs.neural_model
    )


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Report accuracy, loss and the share of Blue predictions for each model and split.

    Accuracy is a percentage. `batch_loss` is the mean over batches of 12 in id order, as a training
    loop would report it; `mean_loss` weights every game equally.
    """
    inputs = Inputs(spark, data_dir, model_dir, dataset_dir=dataset_dir)
    return evaluation.compute_accuracy_and_loss(
        inputs.examples_for(inputs.synergy_model), inputs.models
    )


def compare_models_by_league(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Compare the two models' per-game predictions by league.

    Per split and league, counts the games that both, only one or neither predicted correctly.
    """
    inputs = Inputs(spark, data_dir, model_dir, dataset_dir=dataset_dir)
    examples = inputs.examples_for(inputs.synergy_model)
    return evaluation.compute_agreement_by_league(
        examples, inputs.synergy_model, inputs.neural_model
    )


def model_calibration(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Measure calibration by comparing predicted win probabilities with Blue's observed win rate.

    Returns one row per model, split and probability bin of width 0.1, with its Brier score.
    """
    inputs = Inputs(spark, data_dir, model_dir, dataset_dir=dataset_dir)
    return evaluation.compute_calibration(_predict_examples(inputs))


def model_auc(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Compute each model's exact ROC AUC, with a Blue win as the positive class.

    `auc` is 0.5 for a random ranking and 1 for a perfect one. It is null unless both classes occur.
    """
    inputs = Inputs(spark, data_dir, model_dir, dataset_dir=dataset_dir)
    return evaluation.compute_roc_auc(_predict_examples(inputs))


def model_drift_by_patch(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate both models on the season's valid games by patch, to detect model drift.

    Metrics are unbiased only for patches that the models were not trained on. Games with a champion
    outside a model's vocabulary are counted in its `unscored_games`.
    """
    inputs = Inputs(spark, data_dir, model_dir)
    return evaluation.evaluate_by_patch(inputs.games("patch"), inputs.models)


def model_vs_observed_synergy(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Compare the synergy model's predicted win rate with the observed rate for each teammate pair.

    A large gap between `observed_rate` and `predicted_rate` means the model fits that pair poorly.
    """
    inputs = Inputs(spark, data_dir, model_dir, dataset_dir=dataset_dir)
    model = inputs.synergy_model
    return evaluation.compare_pair_win_rates(inputs.examples_for(model), model)


def recommendation_backtest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    dataset_dir: str | None = None,
) -> DataFrame:
    """Backtest the synergy recommendations to check whether higher-ranked picks won more often.

    Each pick is ranked against every champion absent from its game, as if it were the final pick.
    Returns the win rate per split and `advice_rank`.
    """
    inputs = Inputs(spark, data_dir, model_dir, dataset_dir=dataset_dir)
    model = inputs.synergy_model
    return evaluation.compute_win_rates_by_advice_rank(
        inputs.examples_for(model), model
    )


def _predict_examples(inputs: Inputs) -> DataFrame:
    return scoring.predictions_by_model(
        inputs.examples_for(inputs.synergy_model), inputs.models
    )
