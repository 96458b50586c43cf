"""Unoptimized in-memory NumPy reference implementations of the models, used to verify the jobs."""

import numpy as np

from draftlake.jobs.datasets_sql import EXAMPLES
from tests.support import run_sql


def load_examples(data_dir: str, split: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a split's champion picks (as embedding row indices) and labels."""
    champion_indexes = run_sql(
        "SELECT champion_idx FROM champions ORDER BY 1", data_dir
    )[0].to_numpy()
    examples = run_sql(
        f"""WITH {EXAMPLES} SELECT blue_champions || red_champions, result_binary
        FROM examples WHERE split = '{split}' ORDER BY example_id""",
        data_dir,
    )
    return (
        np.searchsorted(champion_indexes, examples[0].to_pylist()),
        examples[1].to_numpy(),
    )


def load_matrix(data_dir: str, sql: str) -> np.ndarray:
    return np.array(run_sql(sql, data_dir)[0].to_pylist(), float)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def mean_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return np.mean(np.log1p(np.exp(logits)) - labels * logits)


def synergy_forward_backward(
    weights: list, picks: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return the synergy model's logits and the gradients of the mean loss."""
    (embeddings,) = weights
    team_embeddings = embeddings[picks.reshape(-1, 2, 5)]
    teammate_sums = team_embeddings.sum(axis=2, keepdims=True) - team_embeddings
    logits = (team_embeddings * teammate_sums).sum(axis=(2, 3)) @ [1, -1]
    signed_errors = np.outer(sigmoid(logits) - labels, [2, -2]) / len(labels)
    embedding_grad = np.zeros_like(embeddings)
    np.add.at(
        embedding_grad,
        picks.reshape(-1, 2, 5),
        signed_errors[:, :, None, None] * teammate_sums,
    )
    return logits, [embedding_grad]


def neural_forward_backward(
    weights: list, picks: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return the neural model's logits and the gradients of the mean loss, without dropout."""
    embeddings = weights[0]
    layers = list(zip(weights[1::2], weights[2::2]))
    activations = [embeddings[picks].reshape(len(picks), -1)]
    for weight, bias in layers[:-1]:
        activations.append(np.maximum(activations[-1] @ weight.T + bias, 0))
    logits = (activations[-1] @ layers[-1][0].T + layers[-1][1])[:, 0]
    upstream_grad = (sigmoid(logits) - labels)[:, None] / len(labels)
    grads = []
    for i in reversed(range(len(layers))):
        grads = [upstream_grad.T @ activations[i], upstream_grad.sum(axis=0), *grads]
        upstream_grad = upstream_grad @ layers[i][0] * (activations[i] > 0 if i else 1)
    embedding_grad = np.zeros_like(embeddings)
    np.add.at(embedding_grad, picks, upstream_grad.reshape(len(picks), 10, -1))
    return logits, [embedding_grad, *grads]


def run_adam(
    forward_backward, weights: list, train_data: tuple, steps: int, weight_decay: float
) -> list[list]:
    """Run Adam and return the initial weights followed by the weights after each step."""
    history = [weights]
    first_moments = second_moments = [0] * len(weights)
    for step in range(1, steps + 1):
        grads = [
            g + weight_decay * w
            for g, w in zip(forward_backward(history[-1], *train_data)[1], history[-1])
        ]
        first_moments = [0.9 * m + 0.1 * g for m, g in zip(first_moments, grads)]
        second_moments = [
            0.999 * v + 0.001 * g * g for v, g in zip(second_moments, grads)
        ]
        history.append(
            [
                w
                - 0.001 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                for w, m, v in zip(history[-1], first_moments, second_moments)
            ]
        )
    return history
