"""A small causal self-attention model over subword ids, in numpy.

Windows of ``2 * STRIDE`` inputs overlap by half: each window scores only its
last ``STRIDE`` tokens, so every token is scored once and sees at least
``STRIDE`` others before it. All windows of a batch go through one masked
attention. The output is a choice among classes: the most frequent tokens have a
class each, all others share classes by frequency, within which training counts
decide.

With one head, the projections of queries and keys act only as their product,
and that of values only through the layer above; each pair is one matrix here.
"""

from __future__ import annotations

import numpy as np

STRIDE = 16
WIDTH, HIDDEN = 16, 32
ALONE, SHARED = 72, 24


def windows(streams: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (n, 2 * STRIDE) and targets (n, STRIDE) of token streams; -1 where a stream has ended.

    Before a stream's first token stands ``start``.
    """
    sizes = np.array([len(s) for s in streams], np.int64)
    blocks = -(-sizes // STRIDE)
    padded = STRIDE + 1 + blocks * STRIDE
    begin = np.cumsum(padded) - padded
    flat = np.full(int(padded.sum()), -1, np.int64)
    place = np.repeat(begin + STRIDE + 1 - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    flat[(begin[:, None] + np.arange(STRIDE + 1)).ravel()] = start
    flat[place] = np.concatenate([np.empty(0, np.int64), *streams])
    first = np.repeat(begin - STRIDE * (np.cumsum(blocks) - blocks), blocks) + STRIDE * np.arange(blocks.sum())
    inputs = flat[first[:, None] + np.arange(2 * STRIDE)]
    return np.where(inputs < 0, start, inputs), flat[first[:, None] + np.arange(STRIDE + 1, 2 * STRIDE + 1)]


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, kept as an axis of one; a product with ones is faster than ``sum``."""
    return x @ np.ones((x.shape[-1], 1), np.float32)


class AttentionModel:
    """Weights and classes; ``counts`` are the training counts of all token ids."""

    def __init__(self, counts: np.ndarray, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        order = np.argsort(-counts, kind="stable")
        self.classes = np.empty(len(counts), np.int64)
        self.classes[order[:ALONE]] = np.arange(len(order[:ALONE]))
        smooth = counts + 0.1
        # Shares of equal mass keep each class useful.
        mass = np.cumsum(smooth[order[ALONE:]])
        self.classes[order[ALONE:]] = ALONE + np.minimum((mass / mass[-1] * SHARED).astype(np.int64), SHARED - 1)
        self.within = np.log(smooth / np.bincount(self.classes, smooth, ALONE + SHARED)[self.classes]).astype(np.float32)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {
            "embed": 0.3 * rng.standard_normal((len(counts), WIDTH)).astype(np.float32),
            "place": 0.3 * rng.standard_normal((2 * STRIDE, WIDTH)).astype(np.float32),
            "query": draw(WIDTH, WIDTH),
            "up": draw(2 * WIDTH, HIDDEN),
            "out": draw(HIDDEN, ALONE + SHARED),
            "bias": np.log(np.bincount(self.classes, smooth, ALONE + SHARED) + 1e-9).astype(np.float32),
        }
        later = np.arange(2 * STRIDE) > STRIDE + np.arange(STRIDE)[:, None]
        self.seen = np.where(later, np.float32(0), np.float32(1))

    def _forward(self, inputs: np.ndarray) -> tuple:
        w = self.weights
        x = w["embed"][inputs]
        x += w["place"]
        own = x[:, STRIDE:]
        a = (own @ w["query"]) @ x.transpose(0, 2, 1)
        np.clip(a, -60, 60, out=a)  # keeps the exponentials within range
        np.exp(a, out=a)
        a *= self.seen
        a *= 1 / _row_sums(a)
        both = np.concatenate([own, a @ x], axis=2)
        h = both.reshape(-1, 2 * WIDTH) @ w["up"]
        h /= 1 + np.abs(h)  # within -1 and 1, so that no exponential of the logits overflows
        logits = h @ w["out"]
        logits += w["bias"]
        return x, a, both, h, logits

    def log10(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """log10 probability of each target, 0 where there is none."""
        found = np.zeros(targets.shape, np.float32)
        for at in range(0, len(inputs), 512):
            logits = self._forward(inputs[at : at + 512])[-1]
            target = np.maximum(targets[at : at + 512], 0)
            own = logits[np.arange(len(logits)), self.classes[target].ravel()]
            whole = np.log(_row_sums(np.exp(logits, out=logits))[:, 0])
            found[at : at + 512] = (own - whole).reshape(target.shape) + self.within[target]
        return np.where(targets < 0, 0, found) / np.float32(np.log(10))

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """For each table of weights the rows that the batch touches, and their gradients."""
        w = self.weights
        x, a, both, h, logits = self._forward(inputs)
        known = (targets >= 0).ravel()
        share = known[:, None] / np.float32(max(1, known.sum()))
        g = np.exp(logits, out=logits)
        g *= share / _row_sums(g)
        g[np.arange(len(g)), self.classes[np.maximum(targets, 0)].ravel()] -= share[:, 0]
        flat, own = both.reshape(-1, 2 * WIDTH), x[:, STRIDE:]
        grads = {"out": h.T @ g, "bias": g.sum(axis=0)}
        dh = (g @ w["out"].T) * (1 - np.abs(h)) ** 2
        grads["up"] = flat.T @ dh
        dboth = (dh @ w["up"].T).reshape(both.shape)
        dread = dboth[:, :, WIDTH:]
        da = dread @ x.transpose(0, 2, 1)
        ds = a * (da - _row_sums(da * a))
        dq = ds @ x
        grads["query"] = own.reshape(-1, WIDTH).T @ dq.reshape(-1, WIDTH)
        dx = ds.transpose(0, 2, 1) @ (own @ w["query"]) + a.transpose(0, 2, 1) @ dread
        dx[:, STRIDE:] += dboth[:, :, :WIDTH] + dq @ w["query"].T
        grads["place"] = dx.sum(axis=0)
        # Equal tokens stand together after sorting, so that each run is summed at once.
        order = np.argsort(inputs, axis=None, kind="stable")
        tokens = inputs.ravel()[order]
        begins = np.flatnonzero(np.diff(tokens, prepend=tokens[:1] + 1))
        summed = np.add.reduceat(dx.reshape(-1, WIDTH)[order], begins)
        return {"embed": (tokens[begins], summed), **{name: (slice(None), g) for name, g in grads.items()}}

    def fit(
        self, streams: list[np.ndarray], start: int, least: int, span: tuple[float, float] = (0, 1), batch: int = 256, rate: float = 0.01
    ) -> None:
        """Adam on every window of ``streams`` in random order, over again until ``least`` steps are done.

        ``span`` is the part of the whole training that this call covers; the pace falls in its second half.
        """
        inputs, targets = windows(streams, start)
        if not len(inputs):
            return
        steps = max(least, -(-len(inputs) // batch))
        rng = np.random.default_rng(1)
        order = np.concatenate([rng.permutation(len(inputs)) for _ in range(-(-steps * batch // len(inputs)))])
        self.weights = {name: w.copy() for name, w in self.weights.items()}
        first = {n: np.zeros_like(x) for n, x in self.weights.items()}
        second = {n: np.zeros_like(x) for n, x in self.weights.items()}
        # Small numbers are sorted by their digits, in linear time.
        inputs = inputs.astype(np.min_scalar_type(len(self.classes)))
        for step in range(1, steps + 1):
            drawn = order[(step - 1) * batch : step * batch]
            done = span[0] + (span[1] - span[0]) * (step - 1) / steps
            pace = np.float32(rate * min(1.0, 2 * (1 - done)) / (1 - 0.9**step))
            for name, (rows, g) in self._gradients(inputs[drawn], targets[drawn]).items():
                first[name][rows] = m = 0.9 * first[name][rows] + 0.1 * g
                second[name][rows] = s = 0.99 * second[name][rows] + 0.01 * g * g
                self.weights[name][rows] -= pace * m / (np.sqrt(s / np.float32(1 - 0.99**step)) + np.float32(1e-8))

    def rows(self) -> np.ndarray:
        """All weights as one table of ``WIDTH`` columns."""
        return np.concatenate([w.reshape(-1, WIDTH) for w in self.weights.values()])

    def set_rows(self, rows: np.ndarray) -> None:
        """Take the weights from a table like that of ``rows``."""
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = rows[at : at + w.size // WIDTH].reshape(w.shape)
            at += w.size // WIDTH
