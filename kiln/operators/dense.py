"""NumPy kernels run inside Spark tasks on Arrow batches: dense layers, convolutions, MLPs.

These are per-batch helpers. Spark partitions the rows, ships the (small,
fixed-size) weights with the task, and reduces whatever the kernels emit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# ---------------------------------------------------------------- stand-in weights


def fixed_dense_weights(inputs: int = 784, classes: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Stand-in dense layer: W[i][c] = sin(i * (c + 1) + 1) / 28, b[c] = c / 10."""
    i = np.arange(inputs, dtype=np.float64)[:, None]
    c = np.arange(classes, dtype=np.float64)[None, :]
    return np.sin(i * (c + 1) + 1) / 28.0, np.arange(classes, dtype=np.float64) / 10.0


def fixed_conv_kernels(kernels: int = 6, size: int = 5) -> np.ndarray:
    """Stand-in 5x5 kernels: K[k][u][v] = cos(k + 5u + v) / 5."""
    k = np.arange(kernels)[:, None, None]
    u = np.arange(size)[None, :, None]
    v = np.arange(size)[None, None, :]
    return np.cos(k + size * u + v) / 5.0


def fixed_embedding(rows: int = 10000, width: int = 16) -> np.ndarray:
    """Stand-in embedding table: E[t][d] = sin(t * (d + 1)) / 10."""
    t = np.arange(rows, dtype=np.float64)[:, None]
    d = np.arange(width, dtype=np.float64)[None, :]
    return np.sin(t * (d + 1)) / 10.0


# ---------------------------------------------------------------- activations and losses


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def logsumexp(z: np.ndarray, axis: int = -1) -> np.ndarray:
    m = z.max(axis=axis, keepdims=True)
    return (m + np.log(np.exp(z - m).sum(axis=axis, keepdims=True))).squeeze(axis)


def cross_entropy_rows(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per-row cross-entropy from logits z and integer labels y."""
    return logsumexp(z, axis=1) - z[np.arange(len(y)), y]


# ---------------------------------------------------------------- convolution


def conv2d_valid(x: np.ndarray, kernels: np.ndarray, bias: np.ndarray | None = None) -> np.ndarray:
    """Cross-correlation, stride 1, no padding.

    x: (n, C, H, W); kernels: (O, C, k, k) -> (n, O, H-k+1, W-k+1).
    """
    k = kernels.shape[-1]
    win = np.lib.stride_tricks.sliding_window_view(x, (k, k), axis=(2, 3))  # n,C,H',W',k,k
    out = np.einsum("nchwuv,ocuv->nohw", win, kernels, optimize=True)
    if bias is not None:
        out = out + bias[None, :, None, None]
    return out


def max_pool2(x: np.ndarray) -> np.ndarray:
    """Max over disjoint 2x2 blocks: (n, C, H, W) -> (n, C, H/2, W/2)."""
    n, c, h, w = x.shape
    return x[:, :, : h - h % 2, : w - w % 2].reshape(n, c, h // 2, 2, w // 2, 2).max(axis=(3, 5))


# ---------------------------------------------------------------- Arrow helpers


def list_column(mat: np.ndarray, dtype=pa.float64()) -> pa.ListArray:
    """A 2-D NumPy array as an Arrow list column (one list per row)."""
    rows, width = mat.shape
    offsets = pa.array(np.arange(0, (rows + 1) * width, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.ravel(), dtype))


# ---------------------------------------------------------------- multilayer perceptron


def init_mlp(sizes: list[int], seed: int, kind: str = "uniform_fan_in") -> list[np.ndarray]:
    """Weights and biases [W1, b1, W2, b2, ...] for layer sizes like [784, 128, 10].

    ``uniform_fan_in``: U(-1/sqrt(fan_in), 1/sqrt(fan_in)); ``uniform_one``: U(-1, 1).
    """
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(sizes, sizes[1:]):
        bound = 1.0 if kind == "uniform_one" else 1.0 / np.sqrt(fan_in)
        params.append(rng.uniform(-bound, bound, (fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, fan_out))
    return params


def _act(z: np.ndarray, kind: str) -> np.ndarray:
    return np.maximum(z, 0) if kind == "relu" else np.tanh(z)


def _act_grad(a: np.ndarray, kind: str) -> np.ndarray:
    return (a > 0).astype(a.dtype) if kind == "relu" else 1.0 - a * a


def mlp_forward(params: list[np.ndarray], x: np.ndarray, hidden: str = "relu",
                output: str = "linear") -> tuple[np.ndarray, list[np.ndarray]]:
    """Output of the network and the activations of every layer (input first)."""
    acts = [x]
    h = x
    layers = len(params) // 2
    for i in range(layers):
        z = h @ params[2 * i] + params[2 * i + 1]
        if i < layers - 1:
            h = _act(z, hidden)
        else:
            h = np.tanh(z) if output == "tanh" else z
        acts.append(h)
    return h, acts


def mlp_backward(params: list[np.ndarray], acts: list[np.ndarray], grad_out: np.ndarray,
                 hidden: str = "relu", output: str = "linear") -> list[np.ndarray]:
    """Gradients of a loss w.r.t. every parameter, given d loss / d output."""
    grads = [None] * len(params)
    layers = len(params) // 2
    g = grad_out * (1.0 - acts[-1] ** 2) if output == "tanh" else grad_out
    for i in reversed(range(layers)):
        grads[2 * i] = acts[i].T @ g
        grads[2 * i + 1] = g.sum(axis=0)
        if i > 0:
            g = (g @ params[2 * i].T) * _act_grad(acts[i], hidden)
    return grads


def flatten(params: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def unflatten(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, pos = [], 0
    for p in like:
        out.append(flat[pos:pos + p.size].reshape(p.shape))
        pos += p.size
    return out


def input_gradient(params: list[np.ndarray], acts: list[np.ndarray], grad_out: np.ndarray, hidden: str = "relu") -> np.ndarray:
    """Gradient of a loss by every row's inputs, given d loss / d output."""
    g = grad_out
    for i in reversed(range(len(params) // 2)):
        g = g @ params[2 * i].T
        if i > 0:
            g = g * _act_grad(acts[i], hidden)
    return g


class Perceptron:
    """A dense network as trainers use it: outputs and gradients for given parameters."""

    def __init__(self, hidden: str = "relu"):
        self.hidden = hidden

    def forward(self, params: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        return mlp_forward(params, x, self.hidden)

    def backward(self, params: list[np.ndarray], acts: list[np.ndarray], grad_out: np.ndarray) -> list[np.ndarray]:
        return mlp_backward(params, acts, grad_out, self.hidden)


class Optimizer:
    """Plain SGD, SGD with momentum 0.9 or Adam (Kingma and Ba 2015) over a list of arrays."""

    def __init__(self, kind: str, lr: float, beta1: float = 0.9, beta2: float = 0.999,
                 eps: float = 1e-7):
        self.kind, self.lr, self.b1, self.b2, self.eps = kind, lr, beta1, beta2, eps

    def step(self, params, grads, state):
        if self.kind == "sgd":
            return [p - self.lr * g for p, g in zip(params, grads)], state
        if self.kind == "momentum":
            m = [self.b1 * mi + g for mi, g in zip(state["m"], grads)]
            return [p - self.lr * mi for p, mi in zip(params, m)], {"t": state["t"] + 1, "m": m}
        t = state["t"] + 1
        m = [self.b1 * mi + (1 - self.b1) * g for mi, g in zip(state["m"], grads)]
        v = [self.b2 * vi + (1 - self.b2) * g * g for vi, g in zip(state["v"], grads)]
        lr_t = self.lr * np.sqrt(1 - self.b2 ** t) / (1 - self.b1 ** t)
        new = [p - lr_t * mi / (np.sqrt(vi) + self.eps) for p, mi, vi in zip(params, m, v)]
        return new, {"t": t, "m": m, "v": v}

    def init_state(self, params):
        if self.kind == "sgd":
            return {"t": 0}
        if self.kind == "momentum":
            return {"t": 0, "m": [np.zeros_like(p) for p in params]}
        return {"t": 0, "m": [np.zeros_like(p) for p in params], "v": [np.zeros_like(p) for p in params]}
