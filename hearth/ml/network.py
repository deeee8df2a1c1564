"""A dense regression network in NumPy: forward pass, gradients and optimizers.

This is the per-task numerical kernel. Spark decides which rows a task sees
(one training shard, one Arrow batch to score); this module only does the
arithmetic on that block.

Conventions follow the common Keras defaults: Glorot-uniform weights, zero
biases, ReLU hidden layers, a linear output, MSE loss; Adam with beta 0.9 and
0.999 and epsilon 1e-7; Adadelta with rho 0.95 and epsilon 1e-7, its update
multiplied by the learning rate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

ADAM_BETA1, ADAM_BETA2, ADAM_EPS = 0.9, 0.999, 1e-7
ADADELTA_RHO, ADADELTA_EPS = 0.95, 1e-7


@dataclass
class Network:
    """Dense layers with an input scaler and the ordered input names."""

    features: tuple[str, ...]
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    activations: list[str]
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None

    @classmethod
    def init(cls, features, hidden=(20, 20), seed: int = 0, mean=None, scale=None) -> "Network":
        rng = np.random.default_rng(seed)
        sizes = [len(features), *hidden, 1]
        ws, bs = [], []
        for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
            limit = np.sqrt(6.0 / (fan_in + fan_out))
            ws.append(rng.uniform(-limit, limit, size=(fan_in, fan_out)))
            bs.append(np.zeros(fan_out))
        acts = ["relu"] * len(hidden) + ["linear"]
        return cls(tuple(features), ws, bs, acts,
                   None if mean is None else np.asarray(mean, float),
                   None if scale is None else np.asarray(scale, float))

    # -- parameters as one flat vector (for averaging and storage) ------------
    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for pair in zip(self.weights, self.biases) for a in pair])

    def layers(self, params: np.ndarray) -> list[np.ndarray]:
        """Each layer's weights, with the biases as last row, as views into rows of flat ``params``."""
        out, i = [], 0
        for w in self.weights:
            n, m = w.shape
            out.append(params[:, i:i + (n + 1) * m].reshape(len(params), n + 1, m))
            i += (n + 1) * m
        return out

    def with_flat(self, vec: np.ndarray) -> "Network":
        ws, bs, i = [], [], 0
        for w, b in zip(self.weights, self.biases):
            ws.append(vec[i:i + w.size].reshape(w.shape)); i += w.size
            bs.append(vec[i:i + b.size].copy()); i += b.size
        return Network(self.features, ws, bs, list(self.activations), self.mean, self.scale)

    @property
    def size(self) -> int:
        return sum(w.size + b.size for w, b in zip(self.weights, self.biases))

    # -- inference -------------------------------------------------------------
    def standardise(self, x: np.ndarray) -> np.ndarray:
        if self.mean is None or self.scale is None:
            return x
        return (x - self.mean) / self.scale

    def forward(self, x: np.ndarray) -> np.ndarray:
        h = x
        for w, b, act in zip(self.weights, self.biases, self.activations):
            h = h @ w + b
            if act == "relu":
                h = np.maximum(h, 0.0)
        return h[:, 0]

    def predict(self, raw: np.ndarray) -> np.ndarray:
        """Predictions for raw inputs; NaN for a row with a missing or NaN input."""
        raw = np.asarray(raw, dtype=float)
        bad = np.isnan(raw).any(axis=1)
        out = np.full(raw.shape[0], np.nan)
        if (~bad).any():
            out[~bad] = self.forward(self.standardise(raw[~bad]))
        return out

    # -- training ----------------------------------------------------------------
    def loss_and_grad(self, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
        """MSE of a batch and its gradient with respect to the flat parameters."""
        hs = [x]
        zs = []
        h = x
        for w, b, act in zip(self.weights, self.biases, self.activations):
            z = h @ w + b
            zs.append(z)
            h = np.maximum(z, 0.0) if act == "relu" else z
            hs.append(h)
        err = h[:, 0] - y
        loss = float(np.mean(err ** 2))
        delta = (2.0 / len(y)) * err[:, None]
        grads_w, grads_b = [], []
        for i in range(len(self.weights) - 1, -1, -1):
            if self.activations[i] == "relu":
                delta = delta * (zs[i] > 0)
            grads_w.append(hs[i].T @ delta)
            grads_b.append(delta.sum(axis=0))
            if i:
                delta = delta @ self.weights[i].T
        grads_w.reverse(); grads_b.reverse()
        return loss, np.concatenate([a.ravel() for pair in zip(grads_w, grads_b) for a in pair])


@dataclass
class Optimizer:
    """Adam or Adadelta state over a flat parameter vector."""

    name: str
    learning_rate: float
    slots: list[np.ndarray] = field(default_factory=list)
    step: float = 0.0

    @classmethod
    def create(cls, name: str, learning_rate: float, size: int) -> "Optimizer":
        if name not in ("Adam", "Adadelta"):
            raise ValueError(f"unknown optimizer {name}")
        return cls(name, float(learning_rate), [np.zeros(size), np.zeros(size)], 0.0)

    def update(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.step += 1.0
        a, b = self.slots
        if self.name == "Adam":
            a *= ADAM_BETA1; a += (1 - ADAM_BETA1) * grad
            b *= ADAM_BETA2; b += (1 - ADAM_BETA2) * grad * grad
            lr_t = self.learning_rate * np.sqrt(1 - ADAM_BETA2 ** self.step) / (1 - ADAM_BETA1 ** self.step)
            return params - lr_t * a / (np.sqrt(b) + ADAM_EPS)
        # Adadelta: a accumulates squared gradients, b squared updates.
        a *= ADADELTA_RHO; a += (1 - ADADELTA_RHO) * grad * grad
        upd = np.sqrt(b + ADADELTA_EPS) / np.sqrt(a + ADADELTA_EPS) * grad
        b *= ADADELTA_RHO; b += (1 - ADADELTA_RHO) * upd * upd
        return params - self.learning_rate * upd

    def update_inplace(self, params: np.ndarray, grad: np.ndarray, scratch: np.ndarray) -> None:
        """The same step as :meth:`update`, written into ``params`` (``scratch`` is workspace)."""
        self.step += 1.0
        a, b = self.slots
        if self.name == "Adam":
            a *= ADAM_BETA1; np.multiply(grad, 1 - ADAM_BETA1, out=scratch); a += scratch
            b *= ADAM_BETA2; np.multiply(grad, grad, out=scratch); scratch *= (1 - ADAM_BETA2); b += scratch
            lr_t = self.learning_rate * np.sqrt(1 - ADAM_BETA2 ** self.step) / (1 - ADAM_BETA1 ** self.step)
            np.sqrt(b, out=scratch); scratch += ADAM_EPS
            np.divide(a, scratch, out=scratch); scratch *= lr_t
            params -= scratch
            return
        a *= ADADELTA_RHO; np.multiply(grad, grad, out=scratch); scratch *= (1 - ADADELTA_RHO); a += scratch
        upd = b + ADADELTA_EPS; np.sqrt(upd, out=upd)
        np.add(a, ADADELTA_EPS, out=scratch); np.sqrt(scratch, out=scratch); upd /= scratch; upd *= grad
        b *= ADADELTA_RHO; np.multiply(upd, 1 - ADADELTA_RHO, out=scratch); scratch *= upd; b += scratch
        upd *= self.learning_rate
        params -= upd

    def state(self) -> np.ndarray:
        return np.concatenate([[float(self.step)], *self.slots])

    @classmethod
    def from_state(cls, name: str, learning_rate: float, state: np.ndarray) -> "Optimizer":
        size = (len(state) - 1) // 2
        return cls(name, float(learning_rate), [state[1:1 + size].copy(), state[1 + size:].copy()],
                   float(state[0]))


def train_shards(net: Network, opt: Optimizer, shards: Sequence[tuple[np.ndarray, np.ndarray]], batch_size: int,
                 rngs: Sequence[np.random.Generator]) -> tuple[np.ndarray, list[Optimizer], np.ndarray]:
    """One pass of shuffled mini-batches over each shard (x, y), each from the weights of ``net`` and a copy of ``opt``.

    Returns each shard's parameters, optimizer and sum of batch losses. A network this small
    spends most of a step on calls, so the shards take their steps together, as one more
    dimension of every array. A layer's weights and biases are one matrix, and its inputs
    end with a row of ones.
    """
    batches = [math.ceil(len(y) / batch_size) for _, y in shards]
    order = sorted(range(len(shards)), key=lambda i: -batches[i])  # shards with batches left stand first
    width = shards[0][0].shape[1]
    data = np.empty((len(shards), max(batches) * batch_size, width + 2))
    for place, i in enumerate(order):
        x, y = shards[i]
        rows = np.zeros((len(y) + 1, width + 2))  # the last row fills up the last batch
        rows[:-1, :-2], rows[:-1, -2], rows[:-1, -1] = x, 1.0, y
        drawn = np.full(batches[i] * batch_size, len(y))
        drawn[:len(y)] = rngs[i].permutation(len(y))
        rows.take(drawn, axis=0, out=data[place, :len(drawn)], mode="clip")  # other modes write to a copy first
    sizes = np.array([len(shards[i][1]) for i in order])
    params = np.repeat(net.flat()[None], len(shards), axis=0)
    # The moments of units that no row reaches any more shrink to subnormal numbers, which are slow.
    slots = [np.repeat(np.where(np.abs(s) < 1e-250, 0.0, s)[None], len(shards), axis=0) for s in opt.slots]
    grad, scratch, losses = np.zeros_like(params), np.empty_like(params), np.zeros(len(shards))
    relu = [a == "relu" for a in net.activations]
    counts_of = np.clip(sizes - batch_size * np.arange(max(batches))[:, None], 0, batch_size)
    lives, full = np.count_nonzero(counts_of, axis=1), np.count_nonzero(counts_of == batch_size, axis=1)
    step, live = opt.step, 0
    for t in range(max(batches)):
        if lives[t] != live:
            live = lives[t]
            ws, gs = net.layers(params[:live]), net.layers(grad[:live])
            forward, backward = [w.transpose(0, 2, 1) for w in ws], [w[:, :-1] for w in ws]
            # Units come first in memory, so that those of all shards without the ones are one block.
            outs = [np.ones((w.shape[2] + 1, live, batch_size)).transpose(1, 0, 2) for w in ws]
            sums = [out[:, :-1] for out in outs]
            # Kept as numbers, as products with booleans convert them each time.
            masks = [np.empty_like(z) for z in sums]
            positive = [np.empty_like(z, bool) for z in sums]
            part = Optimizer(opt.name, opt.learning_rate, [s[:live] for s in slots], step)
            now = params[:live], grad[:live], scratch[:live]
        batch = data[:live, t * batch_size:(t + 1) * batch_size].transpose(0, 2, 1)
        counts, hs = counts_of[t, :live], [batch[:, :-1], *outs]
        for i, z in enumerate(sums):
            np.matmul(forward[i], hs[i], out=z)
            if relu[i]:
                np.greater(z, 0, out=positive[i])
                np.copyto(masks[i], positive[i])
                z *= masks[i]
        delta = sums[-1] - batch[:, -1:]
        if full[t] < live:  # the last batch of a shard may have fewer rows
            delta *= np.arange(batch_size) < counts[:, None, None]
        losses[:live] += np.einsum("sij,sij->s", delta, delta) / counts
        delta *= (2.0 / counts)[:, None, None]
        for i in range(len(ws) - 1, -1, -1):
            if relu[i]:
                delta *= masks[i]
            np.matmul(hs[i], delta.transpose(0, 2, 1), out=gs[i])
            if i:  # takes the place of the layer's inputs, which are done with; one output needs no sums
                delta = (np.multiply if delta.shape[1] == 1 else np.matmul)(backward[i], delta, out=sums[i - 1])
        part.update_inplace(*now)
        step = part.step
    place = np.argsort(order)
    return params[place], [Optimizer(opt.name, opt.learning_rate, [s[place[i]] for s in slots], opt.step + batches[i])
                           for i in range(len(shards))], losses[place]


def train_epoch(net: Network, opt: Optimizer, x: np.ndarray, y: np.ndarray, batch_size: int,
                rng: np.random.Generator) -> tuple[Network, float]:
    """One pass of shuffled mini-batches; returns the new network and the mean batch loss, and moves ``opt`` on."""
    if not len(y):
        return net, float("nan")
    params, (after,), losses = train_shards(net, opt, [(x, y)], batch_size, [rng])
    opt.slots, opt.step = after.slots, after.step
    return net.with_flat(params[0]), losses[0] / math.ceil(len(y) / batch_size)
