"""The transformer reconstruction model as NumPy array code.

Used inside Arrow-batched Spark tasks: a task receives a batch of sequences and
the model's weights (a few thousand numbers, broadcast with the task) and returns
reconstructions or gradients.  Layout follows the stored tensor names:

1. ``input_proj``: linear map from ``F`` inputs to width ``d``;
2. sinusoidal positions added (sine on even, cosine on odd channels);
3. encoder layers, each: multi-head self-attention (packed ``in_proj``),
   residual and layer norm, a ReLU feed-forward block, residual and layer norm;
4. a final layer norm ``encoder.norm``;
5. ``compress`` to the latent width with ReLU, then ``output`` back to ``F``.

Weights are a ``dict`` from tensor name to array.  ``backward`` returns
per-sequence gradients so differentially private training can clip each one.
"""

from __future__ import annotations

import math
import re

import numpy as np

LN_EPS = 1e-5


def positional_encoding(length: int, d: int) -> np.ndarray:
    """Sinusoidal positions ``[length, d]``; an odd width drops the last cosine frequency."""
    pe = np.zeros((length, d))
    pos = np.arange(length)[:, None]
    div = np.exp(np.arange(0, d, 2) * (-math.log(10000.0) / d))
    pe[:, 0::2] = np.sin(pos * div)
    pe[:, 1::2] = np.cos(pos * div[: d // 2])
    return pe


def num_layers(weights: dict) -> int:
    idx = {int(m.group(1)) for k in weights if (m := re.match(r"encoder\.layers\.(\d+)\.", k))}
    return max(idx) + 1 if idx else 0


def parameter_count(weights: dict) -> int:
    return int(sum(np.asarray(v).size for v in weights.values()))


def init_weights(
    n_features: int = 8, d: int = 32, latent: int = 16, layers: int = 1, seed: int = 0
) -> dict[str, np.ndarray]:
    """Fresh weights (uniform fan-in initialisation, unit norms)."""
    rng = np.random.default_rng(seed)

    def lin(out: int, inp: int) -> tuple[np.ndarray, np.ndarray]:
        bound = 1.0 / math.sqrt(inp)
        return rng.uniform(-bound, bound, (out, inp)), rng.uniform(-bound, bound, out)

    w: dict[str, np.ndarray] = {}
    w["input_proj.weight"], w["input_proj.bias"] = lin(d, n_features)
    for i in range(layers):
        p = f"encoder.layers.{i}."
        w[p + "self_attn.in_proj_weight"], _ = lin(3 * d, d)
        w[p + "self_attn.in_proj_bias"] = np.zeros(3 * d)
        w[p + "self_attn.out_proj.weight"], _ = lin(d, d)
        w[p + "self_attn.out_proj.bias"] = np.zeros(d)
        w[p + "linear1.weight"], w[p + "linear1.bias"] = lin(latent, d)
        w[p + "linear2.weight"], w[p + "linear2.bias"] = lin(d, latent)
        for n in ("norm1", "norm2"):
            w[p + n + ".weight"] = np.ones(d)
            w[p + n + ".bias"] = np.zeros(d)
    w["encoder.norm.weight"] = np.ones(d)
    w["encoder.norm.bias"] = np.zeros(d)
    w["compress.weight"], w["compress.bias"] = lin(latent, d)
    w["output.weight"], w["output.bias"] = lin(n_features, latent)
    return w


def _ln(x: np.ndarray, g: np.ndarray, b: np.ndarray):
    mu = x.mean(-1, keepdims=True)
    var = x.var(-1, keepdims=True)
    rstd = 1.0 / np.sqrt(var + LN_EPS)
    xhat = (x - mu) * rstd
    return xhat * g + b, (xhat, rstd)


def _ln_back(dy: np.ndarray, g: np.ndarray, cache, each: bool):
    xhat, rstd = cache
    n = xhat.shape[-1]
    dxhat = dy * g
    dx = rstd / n * (n * dxhat - dxhat.sum(-1, keepdims=True) - xhat * (dxhat * xhat).sum(-1, keepdims=True))
    over = 1 if each else (0, 1)
    return dx, (dy * xhat).sum(over), dy.sum(over)


def forward(
    weights: dict, x: np.ndarray, num_heads: int = 1, keep: bool = False, dropout: float = 0.0, rng: np.random.Generator | None = None
):
    """Reconstruct ``x`` of shape ``[B, L, F]``; with ``keep`` also return the cache for :func:`backward`.

    In training, ``rng`` draws which ``dropout`` share of the values inside the encoder is left out.
    """

    def mask(shape: tuple[int, ...]):
        return 1.0 if rng is None or not dropout else (rng.random(shape) >= dropout) / (1.0 - dropout)

    w = weights
    x = np.asarray(x, dtype=np.float64)
    B, L, _ = x.shape
    d = w["input_proj.weight"].shape[0]
    H = num_heads
    dh = d // H
    cache: dict = {"x": x}
    h = x @ w["input_proj.weight"].T + w["input_proj.bias"] + positional_encoding(L, d)
    m_in = mask(h.shape)
    h = h * m_in
    layers = []
    for i in range(num_layers(w)):
        p = f"encoder.layers.{i}."
        h_in = h
        qkv = h @ w[p + "self_attn.in_proj_weight"].T + w[p + "self_attn.in_proj_bias"]
        q, k, v = (qkv[..., j * d : (j + 1) * d].reshape(B, L, H, dh).transpose(0, 2, 1, 3) for j in range(3))
        s = q @ k.transpose(0, 1, 3, 2) / math.sqrt(dh)
        s = s - s.max(-1, keepdims=True)
        pr = np.exp(s)
        pr /= pr.sum(-1, keepdims=True)
        m_pr, m_a, m_r1, m_f2 = mask(pr.shape), mask(h.shape), mask((B, L, w[p + "linear1.bias"].size)), mask(h.shape)
        o = ((pr * m_pr) @ v).transpose(0, 2, 1, 3).reshape(B, L, d)
        a = o @ w[p + "self_attn.out_proj.weight"].T + w[p + "self_attn.out_proj.bias"]
        h1, ln1 = _ln(h_in + a * m_a, w[p + "norm1.weight"], w[p + "norm1.bias"])
        f1 = h1 @ w[p + "linear1.weight"].T + w[p + "linear1.bias"]
        r1 = np.maximum(f1, 0.0) * m_r1
        f2 = r1 @ w[p + "linear2.weight"].T + w[p + "linear2.bias"]
        h, ln2 = _ln(h1 + f2 * m_f2, w[p + "norm2.weight"], w[p + "norm2.bias"])
        masks = dict(m_pr=m_pr, m_a=m_a, m_r1=m_r1, m_f2=m_f2)
        layers.append(dict(h_in=h_in, q=q, k=k, v=v, pr=pr, o=o, ln1=ln1, h1=h1, f1=f1, r1=r1, ln2=ln2, **masks))
    hn, lnf = _ln(h, w["encoder.norm.weight"], w["encoder.norm.bias"])
    c = hn @ w["compress.weight"].T + w["compress.bias"]
    z = np.maximum(c, 0.0)
    out = z @ w["output.weight"].T + w["output.bias"]
    if not keep:
        return out
    cache.update(layers=layers, m_in=m_in, h=h, lnf=lnf, hn=hn, c=c, z=z, H=H, dh=dh, d=d)
    return out, cache


class Reconstructor:
    """The model for inference alone: the result of :func:`forward`, several times as fast.

    Matrices that follow each other are multiplied once, here, and a call works on blocks
    of ``rows`` sequences that stay in the processor's cache, one channel after another.
    ``dtype`` is the precision it computes in.
    """

    def __init__(self, weights: dict, steps: int, num_heads: int = 1, dtype: type = np.float64, rows: int = 128):
        w = {k: np.asarray(v, dtype=np.float64) for k, v in weights.items()}
        d = len(w["input_proj.bias"])
        self.steps, self.num_heads, self.dtype, self.rows, self.layers = steps, num_heads, dtype, rows, []

        def typed(*arrays: np.ndarray) -> list[np.ndarray]:
            return [np.ascontiguousarray(a if a.ndim == 2 else a[:, None], dtype=dtype) for a in arrays]

        # what a layer's tokens are multiplied by, and what is added at each step, to get its input
        into, place = w["input_proj.weight"].T, positional_encoding(steps, d) + w["input_proj.bias"]
        self.enter = typed(into.T, np.tile(place.T, rows))
        for i in range(num_layers(w)):
            g = {k.removeprefix(f"encoder.layers.{i}."): v for k, v in w.items()}
            packed, bias = g["self_attn.in_proj_weight"].T.copy(), g["self_attn.in_proj_bias"].copy()
            for query in (packed[:, :d], bias[:d]):
                query /= math.sqrt(d // num_heads)
            attention = typed(into @ packed, (place @ packed + bias).reshape(1, -1), g["self_attn.out_proj.weight"], g["self_attn.out_proj.bias"])
            norms = typed(*(g[f"norm{n}.{part}"] for n in (1, 2) for part in ("weight", "bias")))
            self.layers.append((attention, norms, typed(*(g[f"linear{n}.{part}"] for n in (1, 2) for part in ("weight", "bias")))))
            into, place = np.eye(d), np.zeros((steps, d))
        inner = w["compress.weight"]
        self.leave = typed(
            inner * w["encoder.norm.weight"], inner @ w["encoder.norm.bias"] + w["compress.bias"], w["output.weight"], w["output.bias"]
        )

    def _unit(self, h: np.ndarray) -> np.ndarray:
        h -= np.full(len(h), 1 / len(h), self.dtype) @ h
        h /= np.sqrt(np.einsum("dn,dn->n", h, h) / self.dtype(len(h)) + self.dtype(LN_EPS))
        return h

    def _attend(self, tokens: np.ndarray, project: np.ndarray, offset: np.ndarray) -> np.ndarray:
        n = len(tokens) // self.steps
        qkv = (tokens @ project).reshape(n, -1)
        qkv += offset
        q, k, v = qkv.reshape(n, self.steps, 3, self.num_heads, -1).transpose(2, 0, 3, 1, 4)
        share = q @ k.transpose(0, 1, 3, 2)
        if max(share.max(), -share.min()) > 80:  # beyond that, the exponential may leave the range of single precision
            share -= share.max(-1, keepdims=True)
        np.exp(share, out=share)
        mixed = share @ v
        mixed /= share @ np.ones((self.steps, 1), self.dtype)
        return mixed.transpose(0, 2, 1, 3).reshape(len(tokens), -1).T

    def _block(self, x: np.ndarray) -> np.ndarray:
        def linear(weight: np.ndarray, h: np.ndarray, bias: np.ndarray) -> np.ndarray:
            out = weight @ h
            out += bias
            return out

        def norm(h: np.ndarray, gain: np.ndarray, bias: np.ndarray) -> np.ndarray:
            h = self._unit(h)
            h *= gain
            h += bias
            return h

        tokens = x.reshape(-1, x.shape[2])
        h = linear(self.enter[0], tokens.T, self.enter[1][:, : len(tokens)])
        for (project, offset, out, out_bias), (gain1, bias1, gain2, bias2), (w1, b1, w2, b2) in self.layers:
            h += linear(out, self._attend(tokens, project, offset), out_bias)
            f = linear(w1, norm(h, gain1, bias1), b1)
            h += linear(w2, np.maximum(f, 0, out=f), b2)
            tokens = norm(h, gain2, bias2).T
        compress, bias, output, output_bias = self.leave
        z = linear(compress, self._unit(h), bias)
        return linear(output, np.maximum(z, 0, out=z), output_bias).T.reshape(x.shape)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Reconstruct ``x`` of shape ``[B, L, F]``."""
        x = np.asarray(x, dtype=self.dtype)
        return np.concatenate([self._block(x[i : i + self.rows]) for i in range(0, len(x), self.rows)] or [x])


def _lin_back(dy: np.ndarray, x: np.ndarray, W: np.ndarray, each: bool):
    """Weight and bias gradients of ``y = x W^T + b`` over ``[B, L, *]``, of ``each`` example or summed."""
    if each:
        return dy @ W, np.einsum("blo,bli->boi", dy, x), dy.sum(1)
    return dy @ W, dy.reshape(-1, dy.shape[2]).T @ x.reshape(-1, x.shape[2]), dy.sum((0, 1))


def backward(weights: dict, cache: dict, dout: np.ndarray, each: bool = True) -> dict[str, np.ndarray]:
    """Gradients of a loss whose output gradient is ``dout``: ``{name: [B, *shape]}``, or summed over the sequences."""
    w = weights
    g: dict[str, np.ndarray] = {}
    B, L, _ = dout.shape
    H, dh, d = cache["H"], cache["dh"], cache["d"]
    dz, g["output.weight"], g["output.bias"] = _lin_back(dout, cache["z"], w["output.weight"], each)
    dc = dz * (cache["c"] > 0)
    dhn, g["compress.weight"], g["compress.bias"] = _lin_back(dc, cache["hn"], w["compress.weight"], each)
    dh_, g["encoder.norm.weight"], g["encoder.norm.bias"] = _ln_back(dhn, w["encoder.norm.weight"], cache["lnf"], each)
    for i in reversed(range(len(cache["layers"]))):
        p = f"encoder.layers.{i}."
        c = cache["layers"][i]
        ds2, g[p + "norm2.weight"], g[p + "norm2.bias"] = _ln_back(dh_, w[p + "norm2.weight"], c["ln2"], each)
        dr1, g[p + "linear2.weight"], g[p + "linear2.bias"] = _lin_back(ds2 * c["m_f2"], c["r1"], w[p + "linear2.weight"], each)
        df1 = dr1 * c["m_r1"] * (c["f1"] > 0)
        dh1, g[p + "linear1.weight"], g[p + "linear1.bias"] = _lin_back(df1, c["h1"], w[p + "linear1.weight"], each)
        dh1 = dh1 + ds2
        ds1, g[p + "norm1.weight"], g[p + "norm1.bias"] = _ln_back(dh1, w[p + "norm1.weight"], c["ln1"], each)
        do, g[p + "self_attn.out_proj.weight"], g[p + "self_attn.out_proj.bias"] = _lin_back(
            ds1 * c["m_a"], c["o"], w[p + "self_attn.out_proj.weight"], each
        )
        do = do.reshape(B, L, H, dh).transpose(0, 2, 1, 3)
        pr, q, k, v = c["pr"], c["q"], c["k"], c["v"]
        dv = (pr * c["m_pr"]).transpose(0, 1, 3, 2) @ do
        dp = do @ v.transpose(0, 1, 3, 2) * c["m_pr"]
        dsc = pr * (dp - (dp * pr).sum(-1, keepdims=True)) / math.sqrt(dh)
        dq = dsc @ k
        dk = dsc.transpose(0, 1, 3, 2) @ q
        dqkv = np.concatenate(
            [t.transpose(0, 2, 1, 3).reshape(B, L, d) for t in (dq, dk, dv)], axis=-1
        )
        dhin, g[p + "self_attn.in_proj_weight"], g[p + "self_attn.in_proj_bias"] = _lin_back(
            dqkv, c["h_in"], w[p + "self_attn.in_proj_weight"], each
        )
        dh_ = dhin + ds1
    _, g["input_proj.weight"], g["input_proj.bias"] = _lin_back(dh_ * cache["m_in"], cache["x"], w["input_proj.weight"], each)
    return g


def loss_and_grad(
    weights: dict, x: np.ndarray, loss: str = "l1", num_heads: int = 1, dropout: float = 0.0, rng: np.random.Generator | None = None,
    each: bool = True,
):
    """Per-sequence losses ``[B]`` and the gradients of those losses, of ``each`` sequence or summed."""
    out, cache = forward(weights, x, num_heads, keep=True, dropout=dropout, rng=rng)
    diff = out - cache["x"]
    n = diff.shape[1] * diff.shape[2]
    if loss in ("l1", "l1_loss"):
        per = np.abs(diff).mean((1, 2))
        dout = np.sign(diff) / n
    elif loss in ("mse", "mse_loss"):
        per = (diff**2).mean((1, 2))
        dout = 2 * diff / n
    else:
        raise ValueError(f"unknown loss: {loss}")
    return per, backward(weights, cache, dout, each)


def flatten(weights: dict, names: list[str]) -> np.ndarray:
    return np.concatenate([np.asarray(weights[n], dtype=np.float64).ravel() for n in names])


def unflatten(vec: np.ndarray, like: dict, names: list[str]) -> dict:
    out, pos = {}, 0
    for n in names:
        shape = np.asarray(like[n]).shape
        size = int(np.prod(shape))
        out[n] = vec[pos : pos + size].reshape(shape)
        pos += size
    return out
