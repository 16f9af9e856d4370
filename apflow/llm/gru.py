"""A small bidirectional gated recurrent network over bytes, in numpy.

It reads a byte string from both ends and gives each position a probability for
every label.  Training is backpropagation through time with Adam.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Byte 0 stands for "no byte" after the end of a short string.
PAD = 0


def to_matrix(strings: Sequence[bytes], width: int) -> np.ndarray:
    """One column per string, one row per position, filled up with ``PAD``; strings must fit the width."""
    joined = b"".join(s.ljust(width, b"\0") for s in strings)
    return np.frombuffer(joined, np.uint8).reshape(len(strings), width).T


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class ByteGru:
    """Weights by name: per direction a byte table, a recurrent matrix and an output matrix, and an output bias."""

    def __init__(self, labels: int, hidden: int = 8, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.w: dict[str, np.ndarray] = {"bias": np.zeros(labels, np.float32)}
        for d in "fb":
            self.w["in_" + d] = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.w["re_" + d] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32)
            self.w["out_" + d] = rng.normal(0, hidden**-0.5, (hidden, labels)).astype(np.float32)

    def _read(self, x: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """Hidden states of one direction, by position; ``keep`` collects what the way back needs."""
        n = self.hidden
        state = np.zeros((x.shape[1], n), np.float32)
        states = np.zeros((*x.shape, n), np.float32)
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            given, own = self.w["in_" + d][x[t]], state @ self.w["re_" + d]
            gates = _sigmoid(given[:, : 2 * n] + own[:, : 2 * n])
            stay, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[:, 2 * n :] + reset * own[:, 2 * n :])
            real = (x[t] != PAD)[:, None]
            if keep is not None:
                keep.append((t, state, stay, reset, new, own[:, 2 * n :], real))
            state = np.where(real, new + stay * (state - new), state)
            states[t] = state
        return states

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Label probabilities by position and string."""
        return self._softmax(self._read(x, "f", None), self._read(x, "b", None))

    def _softmax(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        logits = forward @ self.w["out_f"] + backward @ self.w["out_b"] + self.w["bias"]
        powers = np.exp(logits - logits.max(-1, keepdims=True))
        return powers / powers.sum(-1, keepdims=True)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all real positions, each labelled like its string, and its gradients."""
        n, kept = self.hidden, {"f": [], "b": []}
        states = {d: self._read(x, d, kept[d]) for d in "fb"}
        p = self._softmax(states["f"], states["b"])
        real = (x != PAD)[..., None] / max(1, int((x != PAD).sum()))
        truth = np.eye(p.shape[-1], dtype=np.float32)[y]
        loss = float(-(np.log(p + 1e-12) * truth * real).sum())
        error = ((p - truth) * real).astype(np.float32)
        g = {"bias": error.sum((0, 1))}
        for d in "fb":
            g["out_" + d] = np.einsum("tnh,tnl->hl", states[d], error, optimize=True)
            g["in_" + d] = np.zeros_like(self.w["in_" + d])
            g["re_" + d] = np.zeros_like(self.w["re_" + d])
            by_state = error @ self.w["out_" + d].T
            back = np.zeros((x.shape[1], n), np.float32)
            for t, before, stay, reset, new, own, is_real in reversed(kept[d]):
                total = back + by_state[t]
                by_step = np.where(is_real, total, 0)
                by_new = by_step * (1 - stay) * (1 - new * new)
                by_stay = by_step * (before - new) * stay * (1 - stay)
                by_reset = by_new * own * reset * (1 - reset)
                given = np.concatenate([by_stay, by_reset, by_new], axis=1)
                recurrent = np.concatenate([by_stay, by_reset, by_new * reset], axis=1)
                np.add.at(g["in_" + d], x[t], given)
                g["re_" + d] += before.T @ recurrent
                back = np.where(is_real, total * stay, total) + recurrent @ self.w["re_" + d].T
        return loss, g

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 8, batch: int = 256, rate: float = 0.01, seed: int = 7) -> None:
        """Train on strings (columns of ``x``) with labels ``y``; the learning rate falls to zero."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        steps = rounds * -(-len(y) // batch)
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(y))
            for at in range(0, len(y), batch):
                part = order[at : at + batch]
                _, g = self.gradients(x[:, part], y[part])
                now, step = rate * (1 - step / steps), step + 1
                for k in self.w:
                    mean[k] += 0.1 * (g[k] - mean[k])
                    square[k] += 0.01 * (g[k] ** 2 - square[k])
                    scaled = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.w[k] -= (now * scaled).astype(np.float32)
