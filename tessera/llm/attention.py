"""A small causal self-attention model over classes of subword ids, trained and run in numpy.

The model predicts the next id's class from the ids before it. Ids that stand between the same
neighbours share a class. How often each class follows the last id in the corpus is given; attention
learns how all ids of the window change that.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Ids a window adds, and ids before them that it can attend to.
STEP, CONTEXT = 16, 16
#: Bound of attention scores and of what attention adds to a class's log probability, either way.
LIMIT = np.float32(40)
#: Windows computed at a time, so that their arrays stay in the cache.
BLOCK = 128


def id_classes(points: np.ndarray, counts: np.ndarray, classes: int = 128, frequent: int = 3000) -> np.ndarray:
    """A class per id: frequent ids are clustered by their neighbours, of which ``points`` has a sketch
    per id, each of the others joins the frequent ids that surround it most like; ids never seen share
    the last class."""
    points = points / (np.linalg.norm(points, axis=1, keepdims=True) + 1e-9)
    top = np.argsort(-counts, kind="stable")[:frequent]
    top = top[counts[top] > 0]
    if not len(top):
        return np.zeros(len(counts), np.int32)
    centres = points[top[:classes - 1]]
    for _ in range(15):
        near = (points[top] @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, near, points[top] * np.sqrt(counts[top])[:, None])
        centres = total / (np.linalg.norm(total, axis=1, keepdims=True) + 1e-9)
    out = (points @ centres.T).argmax(axis=1)
    out[counts == 0] = classes - 1
    return out.astype(np.int32)


def windows(ids: np.ndarray, bounds: np.ndarray, start: int,
            choose: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into overlapping windows in which every id is a target once. Only those are built for
    which ``choose``, given each window's text and its first place in ``ids``, is true.

    Returns the windows' inputs (ids before the targets, ``start`` before a text), the place of each
    target in ``ids`` (-1 beyond a text's end) and each window's text."""
    n = np.diff(bounds)
    count = -(-n // STEP)
    text = np.repeat(np.arange(len(n)), count)
    first = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * STEP + bounds[:-1][text]
    if choose:
        chosen = choose(text, first)
        text, first = text[chosen], first[chosen]
    target = first[:, None] + np.arange(STEP)
    target[target >= bounds[1:][text][:, None]] = -1
    source = first[:, None] + np.arange(-CONTEXT - 1, STEP - 1)
    outside = (source < bounds[:-1][text][:, None]) | (source >= bounds[1:][text][:, None])
    inputs = ids[np.where(outside, 0, source)]
    inputs[outside] = start
    return inputs, target, text


class AttentionModel:
    """One attention head with a residual path: the class of the next id from a window's inputs.

    ``classes`` has each id's class, ``after`` a row per id with the log probability of every class
    behind it, and ``start`` is the id that stands before a text."""

    def __init__(self, classes: np.ndarray, after: np.ndarray, start: int, size: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.classes, self.after, self.start = classes, after, start
        self.source = classes.copy()
        self.source[start] = after.shape[1]
        classes = after.shape[1]
        shapes = {"embed": (classes + 1, size), "place": (CONTEXT + STEP, size), "query": (size, size), "key": (size, size),
                  "value": (size, size), "out": (size, classes), "bias": (classes,)}
        scale = {"out": 0.03, "bias": 0}
        self.p = {k: (rng.standard_normal(s) * scale.get(k, 0.3)).astype(np.float32) for k, s in shapes.items()}
        rows, columns = np.arange(CONTEXT, CONTEXT + STEP)[:, None], np.arange(CONTEXT + STEP)
        self.mask = (columns <= rows).astype(np.float32)
        self.room = np.empty((2, 0, classes), np.float32)

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """All steps from the inputs to the classes' logits, which last until the next call."""
        p = self.p
        x = p["embed"].take(self.source[inputs], axis=0)
        x += p["place"]
        last = x[:, CONTEXT:]
        q, k, v = last @ (p["query"] / np.float32(np.sqrt(x.shape[-1]))), x @ p["key"], x @ p["value"]
        # Clipped scores have safe exponentials; looking for each row's maximum takes far longer.
        a = q @ k.transpose(0, 2, 1)
        np.exp(np.clip(a, -LIMIT, LIMIT, out=a), out=a)
        a *= self.mask
        a /= (a @ np.ones(a.shape[-1], np.float32))[..., None]
        seen = a @ v
        h = (last + seen).reshape(-1, x.shape[-1])
        # The largest arrays are used again for the next windows; new ones cost more time than what fills them.
        if len(self.room[0]) < len(h):
            self.room = np.empty((2, len(h), len(p["bias"])), np.float32)
        logits, after = self.room[:, :len(h)]
        np.matmul(h, p["out"], out=logits)
        logits += p["bias"]
        if np.abs(h).max(initial=0) * np.abs(p["out"]).sum(axis=0).max() + np.abs(p["bias"]).max() > LIMIT:
            np.clip(logits, -LIMIT, LIMIT, out=logits)
        logits += self.after.take(inputs[:, CONTEXT:].reshape(-1), axis=0, out=after, mode="clip")
        return x, q, k, v, a, seen, h, logits

    def fit(self, inputs: np.ndarray, targets: np.ndarray, steps: int = 800, batch: int = 256, seed: int = 0, rate: float = 0.01) -> AttentionModel:
        """Adam on batches in random order, every window once before any is used again; ``targets`` are
        classes, -1 where there is none."""
        first = rate
        rng = np.random.default_rng(seed)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        s = {k: np.zeros_like(v) for k, v in self.p.items()}
        order = rng.permutation(len(inputs))
        for step in range(1, steps + 1):
            pick = order[np.arange((step - 1) * batch, step * batch) % len(order)]
            grads = self._gradients(inputs[pick], targets[pick])
            rate = first * (1 - step / (steps + 1))
            for k, g in grads.items():
                m[k] = 0.9 * m[k] + 0.1 * g
                s[k] = 0.99 * s[k] + 0.01 * g * g
                self.p[k] -= (rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        share = np.float32(1 / max(1, np.count_nonzero(targets >= 0)))
        total = {k: np.zeros_like(v) for k, v in self.p.items()}
        for i in range(0, len(inputs), BLOCK):
            for k, g in self._block_gradients(inputs[i:i + BLOCK], targets[i:i + BLOCK].reshape(-1), share).items():
                total[k] += g
        return total

    def _block_gradients(self, inputs: np.ndarray, flat: np.ndarray, share: np.float32) -> dict[str, np.ndarray]:
        """What some windows add to the gradients of a mean in which each target counts ``share``."""
        p = self.p
        x, q, k, v, a, seen, h, off = self.forward(inputs)
        size = x.shape[-1]
        real = np.flatnonzero(flat >= 0)
        np.exp(off, out=off)
        off *= (np.where(flat >= 0, share, np.float32(0)) / (off @ np.ones(off.shape[1], np.float32)))[:, None]
        off[real, flat[real]] -= share
        dh = (off @ p["out"].T).reshape(seen.shape)
        # A row's weighted mean of its scores' gradients is the product of dh with what the row has seen.
        ds = dh @ v.transpose(0, 2, 1)
        ds -= np.einsum("bis,bis->bi", dh, seen)[..., None]
        ds *= a
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
        scale = np.float32(1 / np.sqrt(size))
        dx = dk @ np.ascontiguousarray(p["key"].T)
        dx += dv @ np.ascontiguousarray(p["value"].T)
        dx[:, CONTEXT:] += dh + dq @ p["query"].T * scale
        each = lambda left, right: left.reshape(-1, size).T @ right.reshape(-1, size)
        # Sorted by class, each class's rows are added up at once.
        source = self.source[inputs].reshape(-1).astype(np.uint16)
        order = np.argsort(source, kind="stable")
        source = source[order]
        first = np.flatnonzero(np.append(True, source[1:] != source[:-1]))
        embed = np.zeros_like(p["embed"])
        embed[source[first]] = np.add.reduceat(dx.reshape(-1, size)[order], first, axis=0)
        return {"embed": embed, "place": dx.sum(axis=0), "query": each(x[:, CONTEXT:], dq) * scale, "key": each(x, dk),
                "value": each(x, dv), "out": h.T @ off, "bias": np.ones(len(off), np.float32) @ off}

    def log_scores(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural log probability of the classes of each text's ids."""
        inputs, target, text = windows(ids, bounds, self.start)
        classes = self.classes[ids]
        out = np.zeros(len(bounds) - 1)
        for i in range(0, len(inputs), BLOCK):
            logits = self.forward(inputs[i:i + BLOCK])[-1]
            place = target[i:i + BLOCK].reshape(-1)
            hit = logits[np.arange(len(place)), classes[np.maximum(place, 0)]]
            np.exp(logits, out=logits)
            score = np.where(place >= 0, hit - np.log(logits @ np.ones(logits.shape[1], np.float32)), 0).reshape(-1, STEP).sum(axis=1)
            out += np.bincount(text[i:i + BLOCK], score, minlength=len(out))
        return out
