"""A NumPy LSTM regressor: the forward pass, for scoring stored models.

Weights use the common layout: per layer ``weight_ih_l{k}`` (4H x in), ``weight_hh_l{k}``
(4H x H), ``bias_ih_l{k}``, ``bias_hh_l{k}`` with gate blocks ordered i, f, g, o, a
``_reverse`` twin for the backward direction, and a linear head ``fc.weight``/``fc.bias``
reading the last time step. All functions work on a batch of windows at once.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def _direction(x: np.ndarray, w_ih: np.ndarray, w_hh: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run one direction over ``x`` (batch, steps, in) and return all hidden states."""
    n, steps, _ = x.shape
    hidden = w_hh.shape[1]
    h = np.zeros((n, hidden), dtype=np.float64)
    c = np.zeros((n, hidden), dtype=np.float64)
    proj = x @ w_ih.T + b
    out = np.empty((n, steps, hidden), dtype=np.float64)
    for t in range(steps):
        z = proj[:, t, :] + h @ w_hh.T
        i = _sigmoid(z[:, :hidden])
        f = _sigmoid(z[:, hidden : 2 * hidden])
        g = np.tanh(z[:, 2 * hidden : 3 * hidden])
        o = _sigmoid(z[:, 3 * hidden :])
        c = f * c + i * g
        h = o * np.tanh(c)
        out[:, t, :] = h
    return out


def lstm_forward(x: np.ndarray, weights: dict[str, np.ndarray], num_layers: int, bidirectional: bool = False) -> np.ndarray:
    """Head output for every window in ``x`` (batch, steps, features); dropout is off."""
    seq = x.astype(np.float64)
    for layer in range(num_layers):
        fwd = _direction(
            seq,
            weights[f"lstm.weight_ih_l{layer}"],
            weights[f"lstm.weight_hh_l{layer}"],
            weights[f"lstm.bias_ih_l{layer}"] + weights[f"lstm.bias_hh_l{layer}"],
        )
        if bidirectional:
            sfx = f"_l{layer}_reverse"
            bwd = _direction(
                seq[:, ::-1, :],
                weights[f"lstm.weight_ih{sfx}"],
                weights[f"lstm.weight_hh{sfx}"],
                weights[f"lstm.bias_ih{sfx}"] + weights[f"lstm.bias_hh{sfx}"],
            )[:, ::-1, :]
            seq = np.concatenate([fwd, bwd], axis=2)
        else:
            seq = fwd
    last = seq[:, -1, :]
    return last @ weights["fc.weight"].T[:, 0] + weights["fc.bias"][0]


def weights_from_rows(rows) -> dict[str, np.ndarray]:
    """Turn stored ``(name, shape, values)`` entries (row-major) into arrays."""
    out = {}
    for w in rows:
        shape = tuple(int(s) for s in w["shape"])
        out[w["name"]] = np.asarray(w["values"], dtype=np.float32).astype(np.float64).reshape(shape)
    return out
