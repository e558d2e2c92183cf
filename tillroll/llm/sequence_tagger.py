"""A linear-chain conditional random field with string features, in numpy.

Sequences of one length are handled together, so each step of the forward, backward
and Viterbi recursions is one numpy operation over a whole batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

Features = Sequence[Sequence[str]]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _by_length(sequences: Sequence[Features]) -> dict[int, list[int]]:
    found = defaultdict(list)
    for k, sequence in enumerate(sequences):
        found[len(sequence)].append(k)
    return found


class SequenceTagger:
    """``weights`` holds a row per feature (row 0: unknown), ``moves`` the label transitions."""

    def __init__(self, labels: list[str], features: list[str]):
        self.labels = labels
        self.index = {f: k for k, f in enumerate(features, 1)}
        self.weights = np.zeros((len(features) + 1, len(labels)))
        self.moves = np.zeros((len(labels), len(labels)))

    def _codes(self, sequences: Sequence[Features]) -> np.ndarray:
        """Feature numbers as (sequence, position, feature)."""
        return np.array([[[self.index.get(f, 0) for f in word] for word in s] for s in sequences])

    @classmethod
    def fit(
        cls, sequences: Sequence[Features], tags: Sequence[Sequence[str]], steps: int = 200, decay: float = 1e-3
    ) -> SequenceTagger:
        """Maximise the penalised log-likelihood by gradient steps scaled per weight."""
        features = sorted({f for s in sequences for word in s for f in word})
        model = cls(sorted({t for s in tags for t in s}), features)
        number = {label: k for k, label in enumerate(model.labels)}
        groups = [
            (model._codes([sequences[k] for k in ks]), np.array([[number[t] for t in tags[k]] for k in ks]))
            for length, ks in _by_length(sequences).items()
            if length
        ]
        squares = [np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)]
        for _ in range(steps):
            slopes = [-decay * len(sequences) * model.weights, -decay * len(sequences) * model.moves]
            for codes, gold in groups:
                model._add_slopes(codes, gold, slopes)
            slopes[0][0] = 0
            for weights, slope, square in zip((model.weights, model.moves), slopes, squares):
                square += slope**2
                weights += 0.5 * slope / np.sqrt(square)
        return model

    def _add_slopes(self, codes: np.ndarray, gold: np.ndarray, slopes: list[np.ndarray]) -> None:
        """Add observed minus expected counts of features and transitions."""
        scores = self.weights[codes].sum(axis=2)
        count, length, labels = scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + self.moves, 1)
        for t in range(length - 2, -1, -1):
            back[:, t] = _log_sum(self.moves + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        surplus = np.eye(labels)[gold] - np.exp(ahead + back - total)
        np.add.at(slopes[0], codes, surplus[:, :, None])
        for t in range(1, length):
            pair = ahead[:, t - 1, :, None] + self.moves + (scores[:, t] + back[:, t])[:, None]
            slopes[1] -= np.exp(pair - total).sum(axis=0)
            np.add.at(slopes[1], (gold[:, t - 1], gold[:, t]), 1)

    def tag(self, sequences: Sequence[Features]) -> list[list[str]]:
        """The most likely labels of each sequence (Viterbi)."""
        found: list[list[str]] = [[] for _ in sequences]
        for length, ks in _by_length(sequences).items():
            if not length:
                continue
            scores = self.weights[self._codes([sequences[k] for k in ks])].sum(axis=2)
            best, came = scores[:, 0], []
            for t in range(1, length):
                paths = best[:, :, None] + self.moves
                came.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + scores[:, t]
            states = [best.argmax(axis=1)]
            for step in reversed(came):
                states.append(step[np.arange(len(ks)), states[-1]])
            for k, path in zip(ks, np.stack(states[::-1], axis=1).tolist()):
                found[k] = [self.labels[s] for s in path]
        return found
