"""A linear-chain conditional random field (CRF) with binary labels.

Each sequence step has a set of named features and a relation to the previous step, which selects the
transition weights. Training maximises the conditional likelihood, and decoding uses the Viterbi algorithm.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tierscope.llm.arrays import expand_runs


class LabelledSequence(NamedTuple):
    features: Sequence[Sequence[str]]
    relations: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class ChainModel:
    """CRF feature weights for label 1 and transition scores, indexed as `transitions[relation][prev_label][label]`."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], relations: Sequence[int]
    ) -> list[int]:
        """Return the highest-scoring label sequence. Ties resolve to 0, and unknown features have zero weight."""
        best_0 = best_1 = 0.0
        backpointers = []
        for names, relation in zip(features, relations):
            (trans_00, trans_01), (trans_10, trans_11) = (
                self.transitions[relation] if backpointers else ((0, 0), (0, 0))
            )
            scores_0 = (best_0 + trans_00, best_1 + trans_10)
            scores_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append(
                (int(scores_0[1] > scores_0[0]), int(scores_1[1] > scores_1[0]))
            )
            best_0 = max(scores_0)
            best_1 = max(scores_1) + sum(
                [self.weights.get(name, 0.0) for name in names]
            )
        labels = [int(best_1 > best_0)]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


class _SequenceBatch:
    """Labelled sequences, concatenated so forward-backward can be vectorised across them at each position."""

    def __init__(self, sequences: Sequence[LabelledSequence], num_relations: int):
        step_features = [
            sorted(names) for sequence in sequences for names in sequence.features
        ]
        self.names = sorted({name for names in step_features for name in names})
        feature_index = {name: idx for idx, name in enumerate(self.names)}
        self._feature = np.array(
            [feature_index[name] for names in step_features for name in names], np.int64
        )
        self._step, _ = expand_runs(
            np.array([len(names) for names in step_features], np.int64)
        )
        self._relation = np.array(
            [relation for sequence in sequences for relation in sequence.relations],
            np.int64,
        )
        self._label = np.array(
            [label for sequence in sequences for label in sequence.labels], np.int64
        )
        self._relation_count = num_relations
        _, position = expand_runs(
            np.array([len(sequence.labels) for sequence in sequences], np.int64)
        )
        self._later = np.flatnonzero(position)
        self._by_position = np.split(
            np.argsort(position, kind="stable"), np.bincount(position).cumsum()
        )[1:-1]

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient (observed minus expected counts): feature weights, then transitions."""
        scores = np.bincount(self._step, parameters[self._feature], len(self._label))
        emission = np.exp(np.outer(scores, [-0.5, 0.5]))
        potentials = (
            np.exp(parameters[len(self.names) :]).reshape(-1, 2, 2)[self._relation]
            * emission[:, None, :]
        )
        forward = emission.copy()
        backward = np.ones_like(emission)
        for steps in self._by_position:
            forward[steps] = _normalise_rows(
                np.einsum("si,sij->sj", forward[steps - 1], potentials[steps])
            )
        for steps in reversed(self._by_position):
            backward[steps - 1] = _normalise_rows(
                np.einsum("sij,sj->si", potentials[steps], backward[steps])
            )

        residuals = self._label - _normalise_rows(forward * backward)[:, 1]
        dst_idx = self._later
        expected = (
            forward[dst_idx - 1, :, None]
            * potentials[dst_idx]
            * backward[dst_idx, None, :]
        ).reshape(-1, 4)
        observed = np.eye(4)[2 * self._label[dst_idx - 1] + self._label[dst_idx]]
        transition_grad = np.eye(self._relation_count)[self._relation[dst_idx]].T @ (
            observed - _normalise_rows(expected)
        )
        return np.append(
            np.bincount(self._feature, residuals[self._step], len(self.names)),
            transition_grad,
        )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def fit_crf(
    sequences: Sequence[LabelledSequence],
    num_relations: int,
    l2: float = 1.0,
    num_steps: int = 120,
    learning_rate: float = 0.2,
) -> ChainModel:
    """Fit a CRF with full-batch Adam, maximising the log-likelihood minus `l2` / 2 times the squared weight norm."""
    batch = _SequenceBatch(sequences, num_relations)
    parameters, first_moment, second_moment = np.zeros(
        (3, len(batch.names) + 4 * num_relations)
    )
    for step in range(1, num_steps + 1):
        gradient = batch.gradient(parameters) - l2 * parameters
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        parameters = (
            parameters + learning_rate * (1 - (step - 1) / num_steps) * direction
        )
    weights, transitions = np.split(parameters, [len(batch.names)])
    return ChainModel(
        dict(zip(batch.names, weights.tolist())), transitions.reshape(-1, 2, 2).tolist()
    )
