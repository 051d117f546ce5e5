"""A linear-chain conditional random field over short label sequences, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainCRF:
    """Scores of a label for an item's features, and of a label after another label."""

    emission: np.ndarray  # features x labels
    transition: np.ndarray  # previous label x label

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely label sequence of one chain (Viterbi)."""
        scores = features @ self.emission
        back = np.zeros(scores.shape, np.intp)
        best = scores[0]
        for i in range(1, len(scores)):
            through = best[:, None] + self.transition
            back[i] = through.argmax(0)
            best = through.max(0) + scores[i]
        labels = np.empty(len(scores), np.intp)
        labels[-1] = best.argmax()
        for i in range(len(scores) - 1, 0, -1):
            labels[i - 1] = back[i, labels[i]]
        return labels


def _lse(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train_crf(chains: list[np.ndarray], labels: list[np.ndarray], n_labels: int = 2,
              penalty: float = 1e-5, passes: int = 500, longest: int = 64) -> ChainCRF:
    """Fit by maximum likelihood; chains longer than ``longest`` are cut for training."""
    pieces = [(c[i:i + longest], y[i:i + longest])
              for c, y in zip(chains, labels, strict=True) for i in range(0, len(c), longest)]
    pieces.sort(key=lambda p: -len(p[0]))
    steps = len(pieces[0][0])
    x = np.zeros((steps, len(pieces), chains[0].shape[1]))
    real = np.zeros((steps, len(pieces), n_labels))
    for i, (c, y) in enumerate(pieces):
        x[:len(c), i] = c
        real[np.arange(len(c)), i, y] = 1
    alive = [int(n) for n in real.any(2).sum(1)]  # chains that reach each step come first
    weights = np.zeros(x.shape[2] * n_labels + n_labels ** 2)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    observed = np.zeros((n_labels, n_labels))
    for t in range(1, steps):
        observed += real[t - 1, :alive[t]].T @ real[t, :alive[t]]
    total = sum(alive)
    for k in range(1, passes + 1):
        emission = weights[:-n_labels ** 2].reshape(-1, n_labels)
        transition = weights[-n_labels ** 2:].reshape(n_labels, n_labels)
        scores = x @ emission
        ahead = [scores[0]]
        for t in range(1, steps):
            n = alive[t]
            ahead.append(scores[t, :n] + _lse(ahead[-1][:n, :, None] + transition, 1))
        behind = np.zeros_like(scores)
        expected = np.zeros_like(transition)
        share = np.zeros_like(scores)
        for t in range(steps - 1, -1, -1):
            n = alive[t]
            if t + 1 < steps and (m := alive[t + 1]):
                later = transition + (scores[t + 1, :m] + behind[t + 1, :m])[:, None, :]
                behind[t, :m] = _lse(later, 2)
                both = ahead[t][:m, :, None] + later
                expected += np.exp(both - _lse(both.reshape(m, -1), 1)[:, None, None]).sum(0)
            own = ahead[t] + behind[t, :n]
            share[t, :n] = np.exp(own - _lse(own, 1)[:, None])
        slope = np.concatenate([np.einsum("tnf,tnk->fk", x, share - real).ravel(),
                                (expected - observed).ravel()]) / total + penalty * weights
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        weights = weights - 0.1 * (mean / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-8)
    return ChainCRF(weights[:-n_labels ** 2].reshape(-1, n_labels),
                    weights[-n_labels ** 2:].reshape(n_labels, n_labels))
