"""A stacked LSTM regressor in NumPy: forward pass, backprop through time, Adam.

This is the per-task kernel of the many-model jobs: Spark partitions and
shuffles the series (or series x trial pairs) and each task trains or
scores one small model.  Weights use the stored layout: for layer k,
``lk.w_ih`` (4h x input, row-major), ``lk.w_hh`` (4h x h), ``lk.b_ih`` and
``lk.b_hh`` (4h), gate blocks in the order input, forget, cell, output;
``head.w`` (h) and ``head.b`` (1).  State starts at zero and the head reads
the top layer's last step.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np

BLOCK_STEPS = 10


def layer_keys(num_layers: int) -> list[str]:
    keys = []
    for k in range(num_layers):
        keys += [f"l{k}.w_ih", f"l{k}.w_hh", f"l{k}.b_ih", f"l{k}.b_hh"]
    return keys + ["head.w", "head.b"]


def expected_sizes(input_size: int, hidden: int, num_layers: int) -> dict[str, int]:
    sizes = {}
    for k in range(num_layers):
        fan_in = input_size if k == 0 else hidden
        sizes[f"l{k}.w_ih"] = 4 * hidden * fan_in
        sizes[f"l{k}.w_hh"] = 4 * hidden * hidden
        sizes[f"l{k}.b_ih"] = 4 * hidden
        sizes[f"l{k}.b_hh"] = 4 * hidden
    sizes["head.w"] = hidden
    sizes["head.b"] = 1
    return sizes


def seed_from(*parts) -> int:
    """A 64-bit seed from any values, stable across processes and machines."""
    text = "\x1f".join(str(p) for p in parts).encode()
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")


@dataclass
class LSTM:
    input_size: int
    hidden: int
    num_layers: int
    params: dict[str, np.ndarray]
    buffers: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def init(cls, input_size: int, hidden: int, num_layers: int,
             rng: np.random.Generator, dtype=np.float32) -> "LSTM":
        """Weights uniform within +-1/sqrt(hidden), the usual LSTM start."""
        bound = 1.0 / np.sqrt(hidden)
        params = {}
        for k in range(num_layers):
            fan_in = input_size if k == 0 else hidden
            params[f"l{k}.w_ih"] = rng.uniform(-bound, bound, (4 * hidden, fan_in))
            params[f"l{k}.w_hh"] = rng.uniform(-bound, bound, (4 * hidden, hidden))
            params[f"l{k}.b_ih"] = rng.uniform(-bound, bound, 4 * hidden)
            params[f"l{k}.b_hh"] = rng.uniform(-bound, bound, 4 * hidden)
        params["head.w"] = rng.uniform(-bound, bound, hidden)
        params["head.b"] = rng.uniform(-bound, bound, 1)
        return cls(input_size, hidden, num_layers,
                   {k: v.astype(dtype) for k, v in params.items()})

    @classmethod
    def from_flat(cls, weights: dict, input_size: int, hidden: int, num_layers: int,
                  dtype=np.float32) -> "LSTM":
        params = {}
        for k in range(num_layers):
            fan_in = input_size if k == 0 else hidden
            params[f"l{k}.w_ih"] = np.asarray(weights[f"l{k}.w_ih"], dtype).reshape(4 * hidden, fan_in)
            params[f"l{k}.w_hh"] = np.asarray(weights[f"l{k}.w_hh"], dtype).reshape(4 * hidden, hidden)
            params[f"l{k}.b_ih"] = np.asarray(weights[f"l{k}.b_ih"], dtype).reshape(4 * hidden)
            params[f"l{k}.b_hh"] = np.asarray(weights[f"l{k}.b_hh"], dtype).reshape(4 * hidden)
        params["head.w"] = np.asarray(weights["head.w"], dtype).reshape(hidden)
        params["head.b"] = np.asarray(weights["head.b"], dtype).reshape(1)
        return cls(input_size, hidden, num_layers, params)

    def flat(self) -> dict[str, list[float]]:
        return {k: self.params[k].astype(np.float32).ravel().tolist()
                for k in layer_keys(self.num_layers)}

    # -- forward -----------------------------------------------------------

    def _activations(self, steps: int, batch: int, keep: bool) -> list["Activations"]:
        """Buffers of every layer, made once for a batch size and used again for the next batches."""
        key = (steps, batch, keep)
        if key not in self.buffers:
            if len(self.buffers) == 4:  # whole and last batches of training and validation
                self.buffers.clear()
            self.buffers[key] = [Activations(steps, self.input_size if k == 0 else self.hidden, self.hidden, batch,
                                             self.params["head.w"].dtype, keep) for k in range(self.num_layers)]
        return self.buffers[key]

    def _run(self, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list["Activations"]]:
        """Outputs for inputs x and the activations that led to them."""
        layers = self._activations(x.shape[1], x.shape[0], keep)
        source = x.transpose(1, 2, 0)
        for k, layer in enumerate(layers):
            layer.run(self.params, k, source)
            source = layer.inputs[1:, :self.hidden]
        return self.params["head.w"] @ source[-1] + self.params["head.b"][0], layers

    def forward(self, x: np.ndarray) -> np.ndarray:
        """Outputs s (batch,) for inputs x (batch, steps, input)."""
        return self._run(x, keep=False)[0]

    # -- backward ----------------------------------------------------------

    def loss_and_grads(self, x: np.ndarray, y: np.ndarray):
        """Mean squared error of a batch and its gradient for every weight."""
        out, layers = self._run(x, keep=True)
        err = out - np.asarray(y, out.dtype)
        loss = float(np.mean(err.astype(np.float64) ** 2))
        ds = (2.0 / len(out)) * err
        grads = {"head.w": layers[-1].inputs[-1, :self.hidden] @ ds, "head.b": np.array([ds.sum()], dtype=out.dtype)}
        above, last = None, np.outer(self.params["head.w"], ds)
        for k in reversed(range(self.num_layers)):
            above = layers[k].back(self.params, k, above, last, grads)
        return loss, grads


class Activations:
    """What one layer computes for a batch, with the batch last, and the way back through it.

    ``inputs[t]`` holds the hidden state before step t, the step's input and a one for the bias, so that a step takes one
    matrix product.  ``units[t]`` holds the input, forget and output gates, the candidate, the cell state before the step and
    the tanh of the one after it: each gate lies three blocks before its factor.  Small steps spend their time on
    calls and on new memory, so blocks are computed together and in place.  Only training needs the units of all steps.
    """

    def __init__(self, steps: int, fan_in: int, hidden: int, batch: int, dtype: np.dtype, keep: bool):
        h = self.hidden = hidden
        self.inputs = np.zeros((steps + 1, h + fan_in + 1, batch), dtype)
        self.inputs[:, -1] = 1.0
        self.units = np.zeros((steps + 1 if keep else 2, 6 * h, batch), dtype)
        self.products = np.empty((steps if keep else 1, 2 * h, batch), dtype)
        units = [self.units[t % len(self.units)] for t in range(steps + 1)]
        self.steps = [(self.inputs[t], now[:4 * h], now[:3 * h], now[:2 * h].reshape(2, h, batch), now[3 * h:5 * h].reshape(2, h, batch),
                       after[4 * h:5 * h], now[5 * h:], now[2 * h:3 * h], self.inputs[t + 1, :h],
                       self.products[t % len(self.products)].reshape(2, h, batch)) for t, (now, after) in enumerate(zip(units, units[1:]))]
        if keep:
            self.slopes = np.empty((BLOCK_STEPS, 6 * h, batch), dtype)
            self.dz = self.slopes[:, h:5 * h]
            self.d_inputs = np.empty((steps, h + fan_in, batch), dtype)
            self.back_steps = [(by[4:], by[:4], by[5], by[0], dz) for by, dz in zip(self.slopes.reshape(BLOCK_STEPS, 6, h, batch), self.dz)]

    def run(self, params: dict[str, np.ndarray], k: int, source: np.ndarray) -> None:
        """Compute layer ``k`` for the inputs ``source`` (steps, input, batch)."""
        h = self.hidden
        stored = np.column_stack([params[f"l{k}.w_hh"], params[f"l{k}.w_ih"], params[f"l{k}.b_ih"] + params[f"l{k}.b_hh"]])
        weights = np.concatenate([stored[:2 * h], stored[3 * h:], stored[2 * h:3 * h]])
        weights[:3 * h] *= 0.5  # sigmoid(z) = (1 + tanh(z / 2)) / 2
        self.inputs[:-1, h:-1] = source
        self.units[0, 4 * h:5 * h] = 0.0
        for inputs, z, gates, in_forget, factors, cell, tanh_cell, out_gate, state, products in self.steps:
            np.matmul(weights, inputs, out=z)
            np.tanh(z, out=z)
            np.multiply(gates, 0.5, out=gates)
            np.add(gates, 0.5, out=gates)
            np.multiply(in_forget, factors, out=products)
            np.add(products[0], products[1], out=cell)
            np.tanh(cell, out=tanh_cell)
            np.multiply(out_gate, tanh_cell, out=state)

    def back(self, params: dict[str, np.ndarray], k: int, above: np.ndarray | None, last: np.ndarray,
             grads: dict[str, np.ndarray]) -> np.ndarray:
        """Add the gradients of layer ``k`` and return those of its inputs.

        ``above`` are the gradients of its hidden states from the layer above; the top layer has only that of the ``last`` step.
        What does not depend on the recursion is computed for ``BLOCK_STEPS`` steps at once, few enough to stay in the processor's cache.
        """
        h, steps = self.hidden, len(self.d_inputs)
        stored = [params[f"l{k}.w_hh"], params[f"l{k}.w_ih"]] if k else [params[f"l{k}.w_hh"]]
        weights = np.ascontiguousarray(np.concatenate(stored, axis=1).T)
        d_inputs = self.d_inputs[:, :weights.shape[0]]
        total = np.zeros((4 * h, self.inputs.shape[1]), last.dtype)
        carried, before_block = np.zeros_like(last), np.empty_like(last)
        d_state = last if above is None else above[-1]
        for end in range(steps, 0, -BLOCK_STEPS):
            start = max(0, end - BLOCK_STEPS)
            self._set_slopes(start, end)
            for t in range(end - 1, start - 1, -1):
                by_state, by_cell, d_cell, before, dz = self.back_steps[t - start]
                np.multiply(by_state, d_state, out=by_state)
                np.add(d_cell, carried, out=d_cell)
                np.multiply(by_cell, d_cell, out=by_cell)
                carried = before
                np.matmul(weights, dz, out=d_inputs[t])
                d_state = d_inputs[t, :h]
                if above is not None and t:
                    np.add(d_state, above[t - 1], out=d_state)
            before_block[...] = carried
            carried = before_block
            by_unit, inputs = (part.transpose(1, 0, 2).reshape(part.shape[1], -1) for part in (self.dz[:end - start], self.inputs[start:end]))
            total += by_unit @ inputs.T
        grads[f"l{k}.w_hh"], grads[f"l{k}.w_ih"] = total[:, :h], total[:, h:-1]
        grads[f"l{k}.b_ih"] = grads[f"l{k}.b_hh"] = total[:, -1]
        return d_inputs[:, h:]

    def _set_slopes(self, start: int, end: int) -> None:
        """Fill ``slopes``, which the way back multiplies in place.

        The first four blocks are how the cell before the step and the sums of the input gate, forget gate and candidate move the cell; the last
        two how the sum of the output gate and the cell move the state.
        """
        h, units, slopes = self.hidden, self.units[start:end], self.slopes[:end - start]
        state, out_gate = self.inputs[start + 1:end + 1, :h], units[:, 2 * h:3 * h]
        products = self.products[start:end]
        slopes[:, :h] = units[:, h:2 * h]
        for whole, product, factor, out in (  # each slope is a whole less a product: i g (1 - i), c f (1 - f), i (1 - g g), ...
                (products, products, units[:, :2 * h], slopes[:, h:3 * h]),
                (units[:, :h], products[:, :h], units[:, 3 * h:4 * h], slopes[:, 3 * h:4 * h]),
                (state, state, out_gate, slopes[:, 4 * h:5 * h]),
                (out_gate, state, units[:, 5 * h:], slopes[:, 5 * h:])):
            np.multiply(product, factor, out=out)
            np.subtract(whole, out, out=out)


class Adam:
    """Adam with bias correction (betas 0.9 and 0.999, eps 1e-8)."""

    def __init__(self, params: dict[str, np.ndarray], lr: float,
                 b1: float = 0.9, b2: float = 0.999, eps: float = 1e-8):
        self.lr, self.b1, self.b2, self.eps = lr, b1, b2, eps
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}
        self.scratch = {k: (np.empty_like(v), np.empty_like(v)) for k, v in params.items()}
        self.t = 0

    def step(self, params: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        c1 = 1.0 - self.b1 ** self.t
        c2 = 1.0 - self.b2 ** self.t
        for k, g in grads.items():
            m, v, (move, scale) = self.m[k], self.v[k], self.scratch[k]
            m *= self.b1
            m += np.multiply(g, 1.0 - self.b1, out=move)
            v *= self.b2
            np.multiply(g, g, out=scale)
            v += np.multiply(scale, 1.0 - self.b2, out=scale)
            np.sqrt(np.divide(v, c2, out=scale), out=scale)
            scale += self.eps
            np.multiply(m, self.lr / c1, out=move)
            params[k] -= np.divide(move, scale, out=move)


def windows(rows: np.ndarray, size: int, horizon: int = 1):
    """Strided sliding windows over feature rows and their target indices.

    Returns a read-only view (m, size, features) and the target row index of
    each window; nothing is copied until a batch is gathered.
    """
    n = rows.shape[0]
    m = n - size - horizon + 1
    if m <= 0:
        return np.empty((0, size, rows.shape[1]), rows.dtype), np.empty(0, dtype=np.int64)
    view = np.lib.stride_tricks.sliding_window_view(rows, size, axis=0)[:m]
    view = np.moveaxis(view, -1, 1)
    targets = np.arange(size + horizon - 1, n)
    return view, targets


def batched_mse(model: LSTM, x: np.ndarray, y: np.ndarray, batch_size: int) -> float:
    """Unweighted mean of per-batch MSE, batches in order (a short last one counts fully).

    Outputs do not depend on how windows are grouped, so the forward pass
    runs in large chunks and only the averaging follows the batches.
    """
    if len(y) == 0:
        return float("nan")
    err = predict(model, x) - np.asarray(y, np.float64)
    sq = err * err
    means = [float(np.mean(sq[s:s + batch_size])) for s in range(0, len(sq), batch_size)]
    return float(np.mean(means))


def predict(model: LSTM, x: np.ndarray, batch_size: int = 512) -> np.ndarray:
    out = [model.forward(np.ascontiguousarray(x[s:s + batch_size]))
           for s in range(0, len(x), batch_size)]
    return np.concatenate(out).astype(np.float64) if out else np.empty(0)


def train(model: LSTM, x_train: np.ndarray, y_train: np.ndarray, x_val: np.ndarray,
          y_val: np.ndarray, epochs: int, lr: float, batch_size: int,
          rng: np.random.Generator | None = None, prune_medians=None,
          warmup: int = 5, record: list[list[float]] | None = None):
    """Mini-batch Adam on MSE; returns per-epoch train and validation losses.

    Training batches are shuffled each epoch when ``rng`` is given.  With
    ``prune_medians`` (per-epoch medians of earlier complete trials, NaN when
    none) training stops at the first epoch >= ``warmup`` whose best
    validation loss so far exceeds that epoch's median; the third return
    value is that epoch or None.  A non-finite loss stops training.  ``record``
    gets the losses of each epoch's batches, each from before the weights change on it.
    """
    opt = Adam(model.params, lr)
    train_losses, val_losses = [], []
    best = np.inf
    pruned_at = None
    n = len(y_train)
    for epoch in range(epochs):
        order = rng.permutation(n) if rng is not None else np.arange(n)
        batch_losses = []
        for start in range(0, n, batch_size):
            idx = order[start:start + batch_size]
            loss, grads = model.loss_and_grads(x_train[idx], y_train[idx])
            batch_losses.append(loss)
            opt.step(model.params, grads)
        if record is not None:
            record.append(batch_losses)
        train_losses.append(float(np.mean(batch_losses)) if batch_losses else float("nan"))
        val = batched_mse(model, x_val, y_val, batch_size)
        val_losses.append(val)
        if not np.isfinite(train_losses[-1]) or not np.isfinite(val):
            break
        best = min(best, val)
        if prune_medians is not None and epoch >= warmup and epoch < len(prune_medians):
            med = prune_medians[epoch]
            if med is not None and np.isfinite(med) and best > med:
                pruned_at = epoch
                break
    return train_losses, val_losses, pruned_at
