"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of word vectors and gives the logit of a yes-or-no label.  A
window is an array of rows in a table of distinct words' vectors, with -1 after
its last word.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]
HIDDEN = 8


def new_weights(inputs: int, seed: int = 7) -> Weights:
    draw = np.random.default_rng(seed)
    out: Weights = {"pool": np.zeros(2 * HIDDEN), "out": draw.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    for way in "fb":
        out |= {f"x{way}": draw.normal(0, 0.4, (inputs, 3 * HIDDEN)), f"h{way}": draw.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)), f"c{way}": np.zeros(3 * HIDDEN)}
    return {k: v.astype(np.float32) for k, v in out.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _recur(projected: np.ndarray, rows: np.ndarray, w: np.ndarray, steps: range, keep: list | None) -> np.ndarray:
    """States after each word, read in the order of ``steps``; words past a window's end leave the state as it was."""
    states = np.zeros((rows.shape[1], len(rows), HIDDEN), np.float32)
    h = np.zeros((len(rows), HIDDEN), np.float32)
    for t in steps:
        x = projected[rows[:, t]]
        there = (rows[:, t] >= 0)[:, None]
        g = h @ w
        gates = _sigmoid(x[:, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        n = np.tanh(x[:, 2 * HIDDEN :] + r * g[:, 2 * HIDDEN :])
        new = np.where(there, n + z * (h - n), h)
        if keep is not None:
            keep.append((t, there, h, z, r, n, g[:, 2 * HIDDEN :]))
        states[t] = h = new
    return states


def _pooled(states: np.ndarray, rows: np.ndarray, pool: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attention over the words of each window; a window without words pools to zero."""
    there = (rows >= 0).T
    weight = np.where(there, np.exp(np.clip(states @ pool, -30, 30)), 0)
    weight = weight / np.maximum(weight.sum(0), 1e-9)
    return (weight[:, :, None] * states).sum(0), weight


def _steps(width: int) -> dict[str, range]:
    return {"f": range(width), "b": range(width - 1, -1, -1)}


def logits(weights: Weights, vectors: np.ndarray, windows: np.ndarray, batch: int = 4096) -> np.ndarray:
    """The logit of each window."""
    out = np.empty(len(windows), np.float32)
    # One more row than there are vectors, so that -1 finds one.
    vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
    projected = {way: vectors @ weights[f"x{way}"] + weights[f"c{way}"] for way in "fb"}
    for at in range(0, len(windows), batch):
        rows = windows[at : at + batch]
        states = np.concatenate([_recur(projected[way], rows, weights[f"h{way}"], steps, None) for way, steps in _steps(rows.shape[1]).items()], 2)
        out[at : at + batch] = _pooled(states, rows, weights["pool"])[0] @ weights["out"] + weights["bias"]
    return out


def gradients(weights: Weights, vectors: np.ndarray, rows: np.ndarray, label: np.ndarray, weight: np.ndarray) -> Weights:
    """The gradient of the weighted cross-entropy over some windows."""
    vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]), np.float32)])
    kept: dict[str, list] = {"f": [], "b": []}
    projected = {way: vectors @ weights[f"x{way}"] + weights[f"c{way}"] for way in "fb"}
    states = np.concatenate([_recur(projected[way], rows, weights[f"h{way}"], steps, kept[way]) for way, steps in _steps(rows.shape[1]).items()], 2)
    pooled, attention = _pooled(states, rows, weights["pool"])
    error = (_sigmoid(pooled @ weights["out"] + weights["bias"]) - label) * weight / weight.sum()
    out: Weights = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * weights["out"]
    # Softmax: each word's share moves with how far its state lies from the pooled one.
    d_attention = attention * ((states - pooled) * d_pooled).sum(2)
    out["pool"] = np.einsum("tb,tbh->h", d_attention, states)
    d_states = attention[:, :, None] * d_pooled + d_attention[:, :, None] * weights["pool"]
    for i, way in enumerate("fb"):
        w, dh = weights[f"h{way}"], np.zeros((len(rows), HIDDEN), np.float32)
        dx_sum, dw, dc = np.zeros_like(weights[f"x{way}"]), np.zeros_like(w), np.zeros(3 * HIDDEN, np.float32)
        for t, there, h, z, r, n, g in reversed(kept[way]):
            dh = dh + d_states[t][:, i * HIDDEN : (i + 1) * HIDDEN]
            d = np.where(there, dh, 0)
            dn = d * (1 - z) * (1 - n * n)
            dz, dr = d * (h - n) * z * (1 - z), dn * g * r * (1 - r)
            d_hidden = np.concatenate([dz, dr, dn * r], 1)
            dx = np.concatenate([dz, dr, dn], 1)
            dw += h.T @ d_hidden
            dx_sum += vectors[rows[:, t]].T @ dx
            dc += dx.sum(0)
            dh = np.where(there, d * z, dh) + d_hidden @ w.T
        out |= {f"x{way}": dx_sum, f"h{way}": dw, f"c{way}": dc}
    return out


def train(weights: Weights, vectors: np.ndarray, windows: np.ndarray, label: np.ndarray, weight: np.ndarray, epochs: int, batch: int = 256, rate: float = 0.01, seed: int = 7) -> Weights:
    """Fit the weights with Adam."""
    draw, turn = np.random.default_rng(seed), 0
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for _ in range(epochs):
        order = draw.permutation(len(windows))
        for at in range(0, len(order), batch):
            part, turn = order[at : at + batch], turn + 1
            for k, g in gradients(weights, vectors, windows[part], label[part], weight[part]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                step = first[k] / (1 - 0.9**turn) / (np.sqrt(second[k] / (1 - 0.99**turn)) + 1e-8)
                weights[k] = (weights[k] - rate * step).astype(np.float32)
    return weights
