"""Linear-chain conditional random field over hashed features, trained and decoded in numpy batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of feature rows as one array (sequence, position, feature), and their lengths."""
    sizes = np.array([len(s) for s in sequences])
    out = np.zeros((len(sequences), sizes.max(), sequences[0].shape[1]), dtype=np.int32)
    for i, s in enumerate(sequences):
        out[i, : len(s)] = s
    return out, sizes


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class ChainCrf:
    """``weights[feature, tag]`` and ``moves[tag, next tag]``."""

    weights: np.ndarray
    moves: np.ndarray

    @classmethod
    def fit(
        cls, sequences: list[np.ndarray], tags: list[np.ndarray], n_features: int, n_tags: int,
        rounds: int = 60, rate: float = 0.2, decay: float = 1e-4,
    ) -> ChainCrf:
        """Maximise the likelihood of the tags by full gradients with per-weight step sizes (AdaGrad)."""
        model = cls(np.zeros((n_features, n_tags)), np.zeros((n_tags, n_tags)))
        longest_first = sorted(range(len(tags)), key=lambda i: -len(tags[i]))
        sequences, tags = [sequences[i] for i in longest_first], [tags[i] for i in longest_first]
        features, sizes = padded(sequences)
        n, longest = features.shape[:2]
        gold = np.zeros((n, longest), dtype=np.int64)
        for i, t in enumerate(tags):
            gold[i, : len(t)] = t
        valid = np.arange(longest) < sizes[:, None]
        order = np.argsort(features[valid].reshape(-1), kind="stable")  # places of each feature, one after the other
        used, first = np.unique(features[valid].reshape(-1)[order], return_index=True)
        seen_weights, seen_moves = np.full_like(model.weights, 1e-8), np.full_like(model.moves, 1e-8)
        for _ in range(rounds):
            marginals, pairs = model._expectations(features, sizes)
            miss = marginals
            miss[np.arange(n)[:, None], np.arange(longest), gold] -= 1
            gradient = np.zeros_like(model.weights)
            gradient[used] = np.add.reduceat(miss[valid][order // features.shape[2]], first)
            np.subtract.at(pairs, (gold[:, :-1][valid[:, 1:]], gold[:, 1:][valid[:, 1:]]), 1)
            for weights, g, seen in ((model.weights, gradient, seen_weights), (model.moves, pairs, seen_moves)):
                g = g / n + decay * weights
                seen += g * g
                weights -= rate * g / np.sqrt(seen)
        return model

    def _expectations(self, features: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities of every position, and the expected number of each move; longest sequences first."""
        scores = self.weights[features].sum(axis=2)
        n, longest, k = scores.shape
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        going = [int((sizes > t).sum()) for t in range(longest)]
        for t, m in enumerate(going[1:], 1):
            ahead[:m, t] = scores[:m, t] + _log_sum(ahead[:m, t - 1, :, None] + self.moves, 1)
        for t in range(longest - 2, -1, -1):
            m = going[t + 1]
            behind[:m, t] = _log_sum(self.moves + (scores[:m, t + 1] + behind[:m, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[np.arange(n), sizes - 1], 1)
        pairs = np.zeros((k, k))
        for t, m in enumerate(going[1:], 1):
            move = ahead[:m, t - 1, :, None] + self.moves + (scores[:m, t] + behind[:m, t])[:, None, :]
            pairs += np.exp(move - total[:m, None, None]).sum(axis=0)
        return np.exp(ahead + behind - total[:, None, None]), pairs

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The most likely tags of every sequence (Viterbi), all sequences of a batch at once."""
        if not sequences:
            return []
        features, sizes = padded(sequences)
        scores = self.weights[features].sum(axis=2)
        best, came = scores[:, 0], np.zeros(scores.shape, dtype=np.int32)
        last = best.copy()
        for t in range(1, scores.shape[1]):
            step = best[:, :, None] + self.moves
            came[:, t] = step.argmax(axis=1)
            best = step.max(axis=1) + scores[:, t]
            last[t < sizes] = best[t < sizes]
        tags = np.zeros(scores.shape[:2], dtype=np.int64)
        now, rows = last.argmax(axis=1), np.arange(len(sizes))
        for t in range(scores.shape[1] - 1, -1, -1):
            tags[:, t] = now
            now = np.where((t < sizes) & (t > 0), came[rows, t, now], now)
        return [t[:size] for t, size in zip(tags, sizes)]
