"""Expressions that convert logits and counts into probabilities, losses and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, sqrt


def win_probability(logit: Column) -> Column:
    """Return Blue's win probability, the sigmoid of the logit."""
    return 1 / (1 + exp(-logit))


def predicted_label(logit: Column) -> Column:
    """Return 1 if Blue is predicted to win, otherwise 0; a zero logit predicts Red."""
    return (logit > 0).cast("int")


def log_loss(logit: Column, label: Column) -> Column:
    """Compute binary cross-entropy for a 0/1 label; numerically stable for large logits."""
    return greatest(logit, lit(0.0)) - logit * label + log1p(exp(-F.abs(logit)))


def wilson_lower_bound(wins: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, a conservative win rate estimate."""
    adjusted_stddev = sqrt(wins.cast("double") * (trials - wins) / trials + z * z / 4)
    return (wins + z * z / 2 - z * adjusted_stddev) / (trials + z * z)
