"""A conditional random field (CRF) over an arbitrary token graph, using loopy belief propagation.

Based on Sutton and McCallum, "Collective segmentation and labeling of distant entities in
information extraction" (2004). Belief and message arrays have one row per label.
"""

from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 12
_CONVERGENCE_TOLERANCE = 0.05
_TRAINING_STEPS = 120
_LEARNING_RATE = 0.25
_RMSPROP_UPDATE_RATE = 0.1
_PRIOR_PRECISION = 0.15


class TokenGraph(NamedTuple):
    """Tokens with one feature id per template, connected by typed edges."""

    features: np.ndarray
    left: np.ndarray
    right: np.ndarray
    kinds: np.ndarray


class Potentials(NamedTuple):
    """Log-potentials: unary by (label, feature), pairwise by (edge kind, left label, right label)."""

    unary: np.ndarray
    pairwise: np.ndarray


def compute_marginals(graph: TokenGraph, potentials: Potentials) -> np.ndarray:
    """Return the marginal probability of each label for each token."""
    return _softmax(_propagate_beliefs(graph, potentials)[0])


def train(
    graph: TokenGraph, labels: np.ndarray, initial_potentials: Potentials
) -> Potentials:
    """Maximize label likelihood under a Gaussian prior, using RMSprop and approximate marginals."""
    potentials = Potentials(*(table.copy() for table in initial_potentials))
    mean_squares = [np.ones_like(table) for table in potentials]
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, _TRAINING_STEPS, endpoint=False
    ):
        gradients = _gradient(graph, labels, potentials)
        for table, gradient, mean_square in zip(
            potentials, gradients, mean_squares, strict=True
        ):
            gradient -= _PRIOR_PRECISION * table
            mean_square += _RMSPROP_UPDATE_RATE * (gradient**2 - mean_square)
            table += learning_rate * gradient / np.sqrt(mean_square)
    return potentials


def _propagate_beliefs(
    graph: TokenGraph, potentials: Potentials
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-beliefs and log-messages (all left-to-right edges first, then right-to-left).

    After the first sweep, only tokens whose incoming messages changed beyond the tolerance resend.
    """
    beliefs = sum(
        potentials.unary.take(feature_ids, axis=1) for feature_ids in graph.features
    )
    num_tokens = beliefs.shape[1]
    num_edges = len(graph.left)
    sources = np.concatenate([graph.left, graph.right])
    targets = np.concatenate([graph.right, graph.left])
    tables = np.exp(
        np.concatenate([potentials.pairwise.transpose(0, 2, 1), potentials.pairwise])
    )
    table_ids = np.concatenate([graph.kinds, graph.kinds + len(potentials.pairwise)])
    messages = np.zeros((len(beliefs), 2 * num_edges), beliefs.dtype)
    active = np.arange(2 * num_edges)
    for _ in range(_MAX_SWEEPS):
        # Negative indices wrap around, so this always selects the message in the reverse direction.
        cavity = _softmax(
            beliefs.take(sources[active], axis=1)
            - messages.take(active - num_edges, axis=1)
        )
        for table_id, table in enumerate(tables):
            indices = np.flatnonzero(table_ids[active] == table_id)
            cavity[:, indices] = table @ cavity.take(indices, axis=1)
        new_messages = np.log(cavity / cavity.max(axis=0))
        deltas = new_messages - messages.take(active, axis=1)
        receivers = targets[active]
        messages[:, active] = new_messages
        for belief, delta in zip(beliefs, deltas, strict=True):
            np.add.at(belief, receivers, delta)
        changed = np.zeros(num_tokens, bool)
        changed[receivers[np.abs(deltas).max(axis=0) > _CONVERGENCE_TOLERANCE]] = True
        if not len(active := np.flatnonzero(changed[sources])):
            break
    return beliefs, messages


def _gradient(
    graph: TokenGraph, labels: np.ndarray, potentials: Potentials
) -> Potentials:
    """Return the log-likelihood gradient: observed minus expected feature and label-pair counts."""
    beliefs, messages = _propagate_beliefs(graph, potentials)
    errors = -_softmax(beliefs)
    errors[labels, np.arange(len(labels))] += 1
    unary, pairwise = (np.zeros_like(table) for table in potentials)
    for gradient, error in zip(unary, errors, strict=True):
        np.add.at(gradient, graph.features.ravel(), np.tile(error, len(graph.features)))

    forward_messages, backward_messages = np.split(messages, 2, axis=1)
    left = _softmax(beliefs[:, graph.left] - backward_messages)
    right = _softmax(beliefs[:, graph.right] - forward_messages)
    np.add.at(pairwise, (graph.kinds, labels[graph.left], labels[graph.right]), 1)
    for kind, table in enumerate(np.exp(potentials.pairwise)):
        a = left[:, graph.kinds == kind]
        b = right[:, graph.kinds == kind]
        pairwise[kind] -= table * ((a / (a * (table @ b)).sum(axis=0)) @ b.T)
    return Potentials(unary, pairwise)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
