"""A linear-chain conditional random field (Lafferty et al., 2001) for binary sequence labelling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.15
_L2_PENALTY = 0.3


class Chain(NamedTuple):
    """A labelled sequence. ``edges`` holds the type of the edge between each item and its predecessor."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class ChainModel:
    """Feature weights for label 1, and transition scores indexed as ``[edge type][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def viterbi(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[int]:
        """Return the highest-scoring label sequence. Ties resolve to 0, and unknown features are ignored."""
        score0 = score1 = 0.0
        backpointers = []
        for names, edge in zip(features, edges):
            (t00, t01), (t10, t11) = (
                self.transitions[edge] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                (int(score1 + t10 > score0 + t00), int(score1 + t11 > score0 + t01))
            )
            emission = sum([self.weights.get(name, 0.0) for name in names])
            score0, score1 = (
                max(score0 + t00, score1 + t10),
                max(score0 + t01, score1 + t11) + emission,
            )
        labels = [int(score1 > score0)]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[-2::-1] if backpointers else []


def train(chains: Sequence[Chain], edge_kinds: int) -> ChainModel:
    """Fit a model by maximising the L2-regularised conditional log-likelihood with Adam."""
    likelihood = Likelihood(chains, edge_kinds)
    parameters, first_moment, second_moment = np.zeros((3, likelihood.size))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = likelihood.gradient(parameters) - _L2_PENALTY * parameters
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (1 - step / _TRAINING_STEPS))
            / np.sqrt(1 - 0.9**step)
        )
        parameters = parameters + step_size * first_moment / (
            np.sqrt(second_moment) + 1e-9
        )
    return likelihood.model(parameters)


class Likelihood:
    """The log-likelihood of labelled sequences. The parameter vector holds feature weights, then transition scores."""

    def __init__(self, chains: Sequence[Chain], edge_kinds: int) -> None:
        item_features = [sorted(names) for chain in chains for names in chain.features]
        self._names = sorted({name for names in item_features for name in names})
        feature_ids = {name: index for index, name in enumerate(self._names)}
        self._feature = np.array(
            [feature_ids[name] for names in item_features for name in names], int
        )
        self._item = np.repeat(
            np.arange(len(item_features)),
            np.array([len(names) for names in item_features], int),
        )
        self._edges = np.array([edge for chain in chains for edge in chain.edges], int)
        self._labels = np.array(
            [label for chain in chains for label in chain.labels], int
        )
        positions = np.array(
            [position for chain in chains for position in range(len(chain.labels))], int
        )
        # Group items by position so that each time step is vectorised across all sequences.
        self._steps = [
            np.flatnonzero(positions == position)
            for position in range(1, positions.max(initial=0) + 1)
        ]
        self._linked = np.flatnonzero(positions)
        self.size = len(self._names) + 4 * edge_kinds

    def model(self, parameters: np.ndarray) -> ChainModel:
        weights, transitions = self._unpack(parameters)
        return ChainModel(
            dict(zip(self._names, weights.tolist())), transitions.tolist()
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return observed minus expected counts, computing the expectations with the forward-backward algorithm."""
        weights, transitions = self._unpack(parameters)
        emissions = np.bincount(self._item, weights[self._feature], len(self._labels))
        node = _normalize_rows(np.exp(np.outer(emissions, [-0.5, 0.5])))
        edge = np.exp(transitions)[self._edges]
        forward = node.copy()
        backward = np.ones_like(node)
        for idx in self._steps:
            forward[idx] = _normalize_rows(
                np.einsum("ia,iab->ib", forward[idx - 1], edge[idx]) * node[idx]
            )
        for idx in reversed(self._steps):
            backward[idx - 1] = _normalize_rows(
                np.einsum("iab,ib->ia", edge[idx], node[idx] * backward[idx])
            )

        idx, labels = self._linked, self._labels
        pair_marginals = _normalize_rows(
            (
                forward[idx - 1, :, None] * edge[idx] * (node * backward)[idx, None, :]
            ).reshape(-1, 4)
        )
        pair_residuals = np.eye(4)[2 * labels[idx - 1] + labels[idx]] - pair_marginals
        residuals = labels - _normalize_rows(forward * backward)[:, 1]
        weight_gradient = np.bincount(
            self._feature, residuals[self._item], len(weights)
        )
        transition_gradient = np.einsum(
            "ik,ip->kp", np.eye(len(transitions))[self._edges[idx]], pair_residuals
        )
        return np.append(weight_gradient, transition_gradient)

    def _unpack(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return parameters[: len(self._names)], parameters[len(self._names) :].reshape(
            -1, 2, 2
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]
