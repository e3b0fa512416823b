"""A bidirectional gated recurrent network in numpy, with its gradients.

Both directions run as one stacked array: index 0 reads a sequence forwards,
index 1 backwards. Inputs arrive as gate values, three times the state size:
reset, update and candidate. An input whose update gate is ``KEEP`` leaves the
state as it is, which is how padding is written.
"""

from __future__ import annotations

import numpy as np

KEEP = 30.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def padding(size: int) -> np.ndarray:
    """Gate values that leave a state of ``size`` unchanged."""
    gates = np.zeros(3 * size, np.float32)
    gates[size : 2 * size] = KEEP
    return gates


def forward(gates: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step, and what ``backward`` needs.

    ``gates`` is (steps, 2, sequences, 3 * size), already in each direction's
    own order; ``weights`` is (2, size, 3 * size). States have the same order.
    """
    steps, _, n, _ = gates.shape
    size = weights.shape[1]
    h = np.zeros((2, n, size), np.float32)
    states, kept = np.empty((steps, 2, n, size), np.float32), []
    for t in range(steps):
        a = h @ weights
        rz = sigmoid(gates[t, :, :, : 2 * size] + a[:, :, : 2 * size])
        r, z, inner = rz[:, :, :size], rz[:, :, size:], a[:, :, 2 * size :]
        c = np.tanh(gates[t, :, :, 2 * size :] + r * inner)
        kept.append((h, r, z, c, inner))
        h = c + z * (h - c)
        states[t] = h
    return states, kept


def backward(grads: np.ndarray, weights: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gates and the weights by backpropagation through time."""
    size = weights.shape[1]
    by_gates = np.empty((*grads.shape[:3], 3 * size), np.float32)
    by_weights = np.zeros_like(weights)
    back, carry = weights.transpose(0, 2, 1), np.zeros_like(grads[0])
    for t in range(len(kept) - 1, -1, -1):
        h, r, z, c, inner = kept[t]
        dh = grads[t] + carry
        dc = dh * (1 - z) * (1 - c * c)
        g = by_gates[t]
        g[:, :, :size] = dc * inner * r * (1 - r)
        g[:, :, size : 2 * size] = dh * (h - c) * z * (1 - z)
        g[:, :, 2 * size :] = dc * r
        by_weights += h.transpose(0, 2, 1) @ g
        carry = dh * z + g @ back
        g[:, :, 2 * size :] = dc
    return by_gates, by_weights


def run(table: np.ndarray, ids: np.ndarray, weights: np.ndarray):
    """Yield ``(step, states)`` for sequences of table rows, keeping no history.

    ``table`` is (2, rows, 3 * size): gate values for each direction. ``ids``
    is (steps, sequences). States are (2, sequences, size) and are reused.
    """
    steps, n = ids.shape
    size = weights.shape[1]
    rows = table.shape[1]
    # Each gate has arrays of its own, which keeps them in one piece. The tanh form
    # of the sigmoid halves its input, and a reset gate of twice the size its
    # candidate's weights; that is done once, here.
    parts = [(slice(k * size, (k + 1) * size), table_scale, weight_scale) for k, (table_scale, weight_scale) in enumerate(((0.5, 0.5), (0.5, 0.5), (1, 0.5)))]
    by_reset, by_update, by_new = [(table[:, :, at] * s).reshape(2 * rows, size).astype(np.float32) for at, s, _ in parts]
    to_reset, to_update, to_new = [np.ascontiguousarray(weights[:, :, at] * s, np.float32) for at, _, s in parts]
    h, reset, update, new, given = (np.zeros((2, n, size), np.float32) for _ in range(5))
    flat = given.reshape(2 * n, size)
    both = np.concatenate([ids, ids[::-1] + rows], axis=1)
    for t in range(steps):
        np.matmul(h, to_reset, out=reset)
        np.take(by_reset, both[t], axis=0, out=flat, mode="clip")
        reset += given
        np.tanh(reset, out=reset)
        reset += 1
        np.matmul(h, to_update, out=update)
        np.take(by_update, both[t], axis=0, out=flat, mode="clip")
        update += given
        np.tanh(update, out=update)
        update *= 0.5
        update += 0.5
        np.matmul(h, to_new, out=new)
        new *= reset
        np.take(by_new, both[t], axis=0, out=flat, mode="clip")
        new += given
        np.tanh(new, out=new)
        h -= new
        h *= update
        h += new
        yield t, h


class Adam:
    """Adam over a dictionary of arrays, changed in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float) -> None:
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in grads.items():
            m, s = self.mean[k], self.square[k]
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            self.params[k] -= (rate * m / (np.sqrt(s) + 1e-7)).astype(np.float32)
