"""Estimate each champion's effect on win odds, controlling for teammates, opponents and side."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from draftlake.conventions import TEAM_SIZE
from draftlake.models.champion_index import ChampionIndex
from draftlake.models.packed_games import Blocks, PackedGames, Terms

MAX_ITERATIONS = 100
# Relative changes in the objective below this threshold are treated as floating-point noise.
LOSS_TOLERANCE = 1e-13


def fit_champion_strengths(games: PackedGames, index: ChampionIndex) -> DataFrame:
    """Fit a ridge logistic regression with one coefficient per champion and a Blue-side intercept.

    With so few coefficients the full Hessian is cheap to aggregate, so Newton's method reaches the
    exact minimum in about five passes, where a first-order solver would need dozens.
    """
    size = len(index) + 1
    coefs = step = np.zeros(size)
    picks = np.zeros(len(index))
    best_objective = np.inf
    for _ in range(MAX_ITERATIONS):
        totals = games.add_up(_compute_newton_terms, [coefs])
        if not totals:
            break
        objective = totals["loss"][0] + coefs @ coefs / 2
        if objective > best_objective * (1 + LOSS_TOLERANCE):
            step = step / 2
            coefs = coefs + step
            continue
        best_objective, picks = objective, totals["picks"]
        gradient = totals["gradient"] + coefs
        step = np.linalg.solve(
            totals["hessian"].reshape(size, size) + np.eye(size), gradient
        )
        coefs = coefs - step
        if gradient @ step <= LOSS_TOLERANCE * objective:
            break
    else:
        raise RuntimeError(f"the strengths did not converge in {MAX_ITERATIONS} passes")
    columns = {
        "champion_idx": index.codes,
        "picks": picks.astype(np.int64),
        "odds_ratio": np.exp(coefs[:-1]),
        "blue_odds": np.full(len(index), np.exp(coefs[-1])),
    }
    return games.spark.createDataFrame(pa.table(columns))


def _compute_newton_terms(blocks: Blocks, parameters: list[np.ndarray]) -> Terms:
    (coefs,) = parameters
    for _, games in blocks:
        features = np.zeros((len(games), len(coefs)))
        features[:, -1] = 1
        for seat, champions in enumerate(games.seats.T):
            features[np.arange(len(games)), champions] += 1 if seat < TEAM_SIZE else -1
        logits = features @ coefs
        errors = games.errors(logits)
        probabilities = errors + games.labels
        yield "loss", games.losses(logits).sum()
        yield "gradient", errors @ features
        yield "hessian", (features.T * (probabilities * (1 - probabilities))) @ features
        yield "picks", np.bincount(games.seats.ravel(), minlength=len(coefs) - 1)
