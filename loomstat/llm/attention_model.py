"""A small causal self-attention language model over subword ids, in numpy.

One attention layer reads up to ``2 * BLOCK`` ids and predicts the class of the
next id.  The most frequent ids have a class each; the others share classes by
frequency.  An id's probability is its class's probability times its share of the
class in the corpus, so the probabilities of all ids sum to 1.

Texts are cut into blocks.  The ids of a block look at the block before it and at
their own.  Every id is read and scored once, and it sees ``BLOCK`` to
``2 * BLOCK - 1`` ids of context where the text has them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import as_strided

BLOCK = 16
WIDTH = 16
OWN_CLASSES, SHARED_CLASSES = 128, 32
#: Blocks scored at once: enough to outweigh the cost of calls, few enough for the processor's cache.
BATCH = 128
#: Ids whose blocks are laid out at once.
LAID_OUT = 60_000
#: Powers of two take half the time of natural exponentials, so scores and logits are multiplied with this.
BITS = np.float32(np.log2(np.e))
#: Larger powers of two, summed over all classes, may not be finite.
LARGEST = np.float32(115)


@dataclass
class AttentionModel:
    """Weights by name; ``classes`` and ``shares`` (log10) by id.  The end mark is the last id, padding follows it."""

    weights: dict[str, np.ndarray]
    classes: np.ndarray
    shares: np.ndarray

    @property
    def end(self) -> int:
        return len(self.classes) - 1

    def log10_probabilities(self, texts: Iterable[np.ndarray]) -> np.ndarray:
        """log10 probability of each text's ids and the end mark after them."""
        layers, found = _Layers(self.weights, tabled=True), [np.zeros(0)]
        log2_odds = np.log2(layers.odds)
        for part in in_parts(texts, len):
            keys, targets, owner = blocks(part, self.end)
            totals = np.zeros(len(part))
            for start in range(0, len(keys) - 1, BATCH):
                wanted = targets[start + 1:start + 1 + BATCH].ravel()
                valid = wanted <= self.end
                wanted = np.minimum(wanted, self.end)
                classes = self.classes[wanted]
                logits = _forward(layers, keys[start:start + 1 + BATCH], self.end + 1, 1)["logits"]
                chosen = logits[np.arange(len(logits)), classes] + log2_odds[classes]
                whole = np.exp2(logits, out=logits) @ layers.odds
                log10 = ((chosen - np.log2(whole)) * np.log10(2) + self.shares[wanted]) * valid
                totals += np.bincount(owner[start + 1:start + 1 + BATCH], log10.reshape(-1, BLOCK).sum(1, dtype=np.float64), len(part))
            found.append(totals)
        return np.concatenate(found)


def blocks(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input ids, target ids and text number of every block; ``end + 1`` pads both.

    A block of padding heads each text, so that every other block follows its context.
    """
    counts = np.array([len(ids) // BLOCK + 2 for ids in texts], np.int64)
    inputs, targets = np.full((2, counts.sum() * BLOCK), end + 1, np.intp)
    for ids, at in zip(texts, ((np.cumsum(counts) - counts + 1) * BLOCK).tolist()):
        inputs[at] = end  # marks the start
        inputs[at + 1:at + 1 + len(ids)] = ids
        targets[at:at + len(ids)] = ids
        targets[at + len(ids)] = end
    return inputs.reshape(-1, BLOCK), targets.reshape(-1, BLOCK), np.repeat(np.arange(len(texts)), counts)


class _Layers:
    """The weights in the forms that batches are multiplied with, made once for many batches.

    ``tabled`` projects the embeddings of all ids beforehand, which pays for more ids than there are different ones.
    """

    def __init__(self, w: dict[str, np.ndarray], *, tabled: bool):
        self.embed, self.mix = w["embed"], w["mix"]
        self.projection = np.concatenate([w["q"] * (BITS * _SCALE), w["k"], w["v"], w["self"]], 1)
        self.table = self.embed @ self.projection if tabled else None
        self.near = w["near"] * BITS + _CAUSAL
        self.out = w["out"] * BITS
        # only ratios between classes matter; the floor keeps their inverses finite
        self.odds = np.exp(np.maximum(w["bias"] - w["bias"].max(), np.float32(-40)))

    def project(self, keys: np.ndarray) -> np.ndarray:
        """Query, key, value and own part of each id, side by side."""
        if self.table is None:
            return np.take(self.embed, keys.ravel(), 0) @ self.projection
        return np.take(self.table, keys.ravel(), 0)


def _forward(layers: _Layers, keys: np.ndarray, pad: int, step: int) -> dict[str, np.ndarray]:
    """Class logits, without their bias and in powers of two, after each id of the blocks that have a block before them.

    With a ``step`` of 1 every block continues the one before it; with 2 the blocks come in pairs.
    """
    parts = layers.project(keys)
    own = parts.reshape(-1, BLOCK, 4 * WIDTH)[1::step]
    # each window is a block with the one before it, seen in place
    row, value = parts.strides
    both = as_strided(parts, (len(own), 2 * BLOCK, 4 * WIDTH), (step * BLOCK * row, row, value), writeable=False)
    q, k, v = own[:, :, :WIDTH], both[:, :, WIDTH:2 * WIDTH], both[:, :, 2 * WIDTH:3 * WIDTH]
    scores = np.matmul(q, k.transpose(0, 2, 1))
    scores += layers.near
    if scores.max() > LARGEST:
        np.minimum(scores, LARGEST, out=scores)
    np.exp2(scores, out=scores)
    scores[keys[:-1:step, -1] == pad, :, :BLOCK] = 0  # the block before a text's first one holds nothing
    # every sum is repeated for the whole row, as numpy is slow to spread single values over short rows
    total = np.matmul(scores.reshape(-1, 2 * BLOCK), np.ones((2 * BLOCK, WIDTH), np.float32))
    context = np.matmul(scores, v).reshape(-1, WIDTH)
    total += np.float32(1e-20)
    context /= total
    hidden = context @ layers.mix
    hidden += own[:, :, 3 * WIDTH:].reshape(-1, WIDTH)
    np.tanh(hidden, out=hidden)
    logits = hidden @ layers.out
    if logits.max() > LARGEST:
        np.minimum(logits, LARGEST, out=logits)
    return {"q": q, "k": k, "v": v, "attention": scores, "total": total, "context": context, "hidden": hidden, "logits": logits}


_SCALE = np.float32(WIDTH ** -0.5)
#: No position looks at a later one.
_CAUSAL = np.where(np.arange(2 * BLOCK)[None, :] > BLOCK + np.arange(BLOCK)[:, None], np.float32(-87), np.float32(0))


def _add_gradients(sums: dict[str, np.ndarray], w: dict[str, np.ndarray], layers: _Layers, keys: np.ndarray, classes: np.ndarray,
                   valid: np.ndarray, pad: int, step: int) -> None:
    """Add the gradient of the summed cross-entropy of the valid target classes to ``sums``."""
    f = _forward(layers, keys, pad, step)
    hidden, classes, valid = f["hidden"], classes.ravel(), valid.ravel().astype(np.float32)
    # powers are not divided by their sum, nor multiplied with the odds: the narrow matrices beside them are
    powers = np.exp2(f["logits"], out=f["logits"])
    inner = powers @ (w["out"].T * layers.odds[:, None])
    whole = powers @ layers.odds + np.float32(1e-30)
    share = valid / whole
    shares = np.repeat(share, WIDTH).reshape(-1, WIDTH)
    powers[np.arange(len(powers)), classes] -= whole / layers.odds[classes]
    sums["out"] += (powers.T @ (hidden * shares)).T * layers.odds
    sums["bias"] += (share @ powers) * layers.odds

    inner *= shares
    inner -= np.take(w["out"].T, classes, 0)
    inner *= 1 - hidden * hidden
    inner[valid == 0] = 0
    context = f["context"]
    sums["mix"] += context.T @ inner
    to_context = inner @ w["mix"].T
    to_context /= f["total"]
    shift = np.einsum("ij,ij->i", to_context, context).reshape(-1, BLOCK, 1)
    to_context = to_context.reshape(-1, BLOCK, WIDTH)
    to_scores = np.matmul(to_context, f["v"].transpose(0, 2, 1))
    to_scores -= shift
    to_scores *= f["attention"]
    sums["near"] += to_scores.sum(0)

    x, to_embed = np.take(w["embed"], keys.ravel(), 0), np.zeros((keys.size, WIDTH), np.float32)
    # queries were multiplied with BITS, which the gradients of keys have to lose again
    for name, factor, change in (("q", _SCALE, np.matmul(to_scores, f["k"])),
                                 ("k", 1 / BITS, np.matmul(to_scores.transpose(0, 2, 1), f["q"])),
                                 ("v", np.float32(1), np.matmul(f["attention"].transpose(0, 2, 1), to_context)),
                                 ("self", np.float32(1), inner.reshape(-1, BLOCK, WIDTH))):
        to_part = np.zeros((len(keys), BLOCK, WIDTH), np.float32)
        to_part[1::step] = change[:, -BLOCK:]
        if name in "kv":
            to_part[:-1:step] += change[:, :BLOCK]
        to_part = to_part.reshape(-1, WIDTH)
        sums[name] += (x.T @ to_part) * factor
        to_embed += to_part @ (w[name].T * factor)
    places = (keys.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
    np.add.at(sums["embed"].reshape(-1), places, to_embed.ravel().astype(sums["embed"].dtype))


def gradient_sums(model: AttentionModel, texts: Iterable[np.ndarray]) -> np.ndarray:
    """The cost's gradient summed over all ids of the texts: every weight in the order of ``weights``, then the number of ids."""
    sums, total = {name: np.zeros(value.shape) for name, value in model.weights.items()}, 0
    layers = _Layers(model.weights, tabled=True)
    for part in in_parts(texts, len):
        keys, targets, _ = blocks(part, model.end)
        for start in range(0, len(keys) - 1, BATCH):
            wanted = targets[start + 1:start + 1 + BATCH]
            valid = wanted <= model.end
            _add_gradients(sums, model.weights, layers, keys[start:start + 1 + BATCH], model.classes[np.minimum(wanted, model.end)],
                           valid, model.end + 1, 1)
            total += valid.sum()
    return np.concatenate([*(value.ravel() for value in sums.values()), [total]])


def in_parts(rows: Iterable, ids: Callable[..., int]) -> Iterator[list]:
    """Lists of rows with about ``LAID_OUT`` ids together; ``ids`` counts those of a row."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += ids(row)
        if size > LAID_OUT:
            yield part
            part, size = [], 0
    if part:
        yield part


class _Adam:
    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.steps = weights, 0
        self.first = {name: np.zeros_like(value) for name, value in weights.items()}
        self.second = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            self.first[name] += 0.1 * (gradient - self.first[name])
            self.second[name] += 0.01 * (gradient ** 2 - self.second[name])
            self.weights[name] -= (rate * (self.first[name] / (1 - 0.9 ** self.steps))
                                   / (np.sqrt(self.second[name] / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)


def train_on_sums(model: AttentionModel, sums: Callable[[int, AttentionModel], np.ndarray], steps: int) -> None:
    """Improve a model in place; ``sums(step, model)`` gives the step's ``gradient_sums`` over texts of any number."""
    adam = _Adam(model.weights)
    ends = np.cumsum([value.size for value in model.weights.values()])
    for step in range(steps):
        summed = sums(step, model)
        if summed[-1]:
            parts = np.split((summed[:-1] / summed[-1]).astype(np.float32), ends[:-1])
            adam.step({name: part.reshape(value.shape) for (name, value), part in zip(model.weights.items(), parts)},
                      0.01 * (1 - step / steps))


def id_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class and log10 share of its class of each id, from corpus counts with half a count added to each."""
    smooth = counts + 0.5
    order = np.argsort(-smooth, kind="stable")
    rest = order[OWN_CLASSES:]
    classes = np.empty(len(counts), np.int64)
    classes[order[:OWN_CLASSES]] = np.arange(min(OWN_CLASSES, len(order)))
    mass = np.cumsum(smooth[rest])
    if len(rest):
        classes[rest] = OWN_CLASSES + np.minimum((mass / mass[-1] * SHARED_CLASSES).astype(int), SHARED_CLASSES - 1)
    return classes, np.log10(smooth / np.bincount(classes, smooth)[classes])


def train_attention_model(texts: list[np.ndarray], counts: np.ndarray, *, steps: int = 400, batch: int = 256,
                          seed: int = 0) -> AttentionModel:
    """Train on sample texts; ``counts`` are the corpus counts of all ids, the end mark last."""
    rng = np.random.default_rng(seed)
    classes, shares = id_classes(counts)
    end, kinds = len(counts) - 1, OWN_CLASSES + SHARED_CLASSES

    def start(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * shape[0] ** -0.5).astype(np.float32)

    weights = {name: start(WIDTH, WIDTH) for name in ("q", "k", "v", "self", "mix")}
    frequency = np.bincount(classes, counts + 0.5, kinds) + 1e-9
    weights |= {"embed": 0.3 * rng.standard_normal((end + 2, WIDTH)).astype(np.float32), "out": 0.1 * start(WIDTH, kinds),
                "bias": np.log(frequency / frequency.sum()).astype(np.float32),
                "near": np.zeros((BLOCK, 2 * BLOCK), np.float32)}
    adam = _Adam(weights)
    keys, targets, _ = blocks(texts, end) if texts else (np.zeros((0, BLOCK), np.intp),) * 3
    scored = np.flatnonzero(targets[:, 0] <= end)  # all but those that head a text
    for step in range(1, steps + 1 if len(scored) else 1):
        drawn = scored[rng.integers(0, len(scored), batch)]
        wanted = targets[drawn]
        sums = {name: np.zeros_like(value) for name, value in weights.items()}
        _add_gradients(sums, weights, _Layers(weights, tabled=False), keys[np.stack([drawn - 1, drawn], 1).ravel()],
                       classes[np.minimum(wanted, end)], wanted <= end, end + 1, 2)
        count = np.float32((wanted <= end).sum())
        adam.step({name: value / count for name, value in sums.items()}, 0.02 * min(1, 2 * (1 - step / (steps + 1))))
    return AttentionModel(weights, classes, shares)
