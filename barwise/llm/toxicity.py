"""Toxicity: a bidirectional gated recurrent network with attention pooling.

Each word enters the network as two kinds of evidence from labelled texts: how much
more often the word itself stands in toxic ones, and how much more often its runs of
characters do, which also speaks for words never seen. The network reads windows of
words in both directions, and attention decides which of them count. A text is as
toxic as its worst window; windows overlap and cover the whole text.

The network is trained in numpy on a bounded sample of labelled texts. Evidence is
counted on one half of it and the weights are fitted on the other, so that the
network learns how far to trust the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import plain_words
from barwise.session import ship_package, write_table

WINDOW = 64
STRIDE = 48
HIDDEN = 8
INPUTS = 4
GRAM = 5
TABLE_BITS = 18
SAMPLE_PER_CLASS = 2500
FOLDS = 4
STEPS = 400
RATE = 0.01
BATCH = 1000
BLOCK = 1024
SMOOTHING = 2.0


@dataclass
class Evidence:
    """Log ratios of toxic to other texts that hold a word or a run of characters, by hash."""

    words: np.ndarray
    grams: np.ndarray

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """One row of network inputs for each distinct word."""
        slots, owners, grams = hashed(words)
        rows = np.zeros((len(words), INPUTS), dtype=np.float32)
        rows[:, 0] = self.words[slots]
        values = self.grams[grams]
        if len(owners):
            first = np.flatnonzero(np.diff(owners, prepend=-1))
            rows[owners[first], 1] = np.add.reduceat(values, first) / np.diff(first, append=len(owners))
            rows[owners[first], 2] = np.maximum(np.maximum.reduceat(values, first), 0)
        rows[:, 3] = 1
        return rows


def hashed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(slot of each word, word of each run of characters, slot of each run)."""
    mask = (1 << TABLE_BITS) - 1
    slots = np.array([xxhash.xxh32_intdigest(w) & mask for w in words], dtype=np.int64)
    # a space before each word marks where it begins
    data = np.frombuffer(b" " + b" ".join(words) + b" " * GRAM, dtype=np.uint8).astype(np.uint64)
    n = len(data) - GRAM + 1
    run = np.zeros(n, dtype=np.uint64)
    inside = np.ones(n, dtype=bool)
    for k in range(GRAM):
        run = run << np.uint64(8) | data[k:k + n]
        if k:
            inside &= data[k:k + n] != 32
    owner = np.cumsum(data[:n] == 32) - 1
    run = (run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
    return slots, owner[inside], run[inside].astype(np.int64)


def count_evidence(texts: list[list[bytes]], toxic: np.ndarray) -> Evidence:
    """Log ratios over the texts that hold each word or run, pulled to zero where texts are few."""
    tables = np.zeros((2, 2, 1 << TABLE_BITS))
    for words, label in zip(texts, toxic.astype(int), strict=True):
        slots, _, grams = hashed(list(set(words)))
        tables[0, label, np.unique(slots)] += 1
        tables[1, label, np.unique(grams)] += 1
    shares = (tables + SMOOTHING) / (np.bincount(toxic.astype(int), minlength=2)[None, :, None] + 2 * SMOOTHING)
    ratios = np.log(shares[:, 1] / shares[:, 0]).astype(np.float32)
    ratios[tables.sum(axis=1) == 0] = 0
    return Evidence(*ratios)


def windows(n_words: int) -> np.ndarray:
    """First word of each window; the last one ends with the text."""
    if n_words <= WINDOW:
        return np.zeros(1, dtype=np.int64)
    return np.append(np.arange(0, n_words - WINDOW, STRIDE), n_words - WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The recurrent network; ``forward`` takes windows as (window, word, input) and their lengths."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"x": (2, INPUTS, 3 * HIDDEN), "h": (2, HIDDEN, 3 * HIDDEN), "b": (2, 3 * HIDDEN),
                  "attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        self.weights = {name: (rng.normal(0, 0.3, shape)).astype(np.float32) for name, shape in shapes.items()}

    def _read(self, x: np.ndarray, side: int, keep: list | None) -> np.ndarray:
        """Hidden states after each word, read in the order given."""
        w, u, b = (self.weights[k][side] for k in "xhb")
        h = np.zeros((len(x), HIDDEN), dtype=np.float32)
        states = np.empty((x.shape[1], len(x), HIDDEN), dtype=np.float32)
        for t, own in enumerate(np.ascontiguousarray(x.swapaxes(0, 1)) @ w + b):
            past = h @ u
            gates = _sigmoid(own[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(own[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((h, update, reset, new, past[:, 2 * HIDDEN:]))
            h = new + update * (h - new)
            states[t] = h
        return states

    def forward(self, x: np.ndarray, lengths: np.ndarray, kept: list | None = None) -> np.ndarray:
        """The chance that each window is toxic."""
        steps = [None, None] if kept is None else [[], []]
        ahead, back = self._read(x, 0, steps[0]), self._read(x[:, ::-1], 1, steps[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        scores = states @ self.weights["attend"]
        scores[np.arange(x.shape[1])[:, None] >= np.maximum(lengths, 1)] = -np.inf
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        if kept is not None:
            kept += [steps, states, attention, pooled]
        return _sigmoid(pooled @ self.weights["out"] + self.weights["bias"])

    def _unread(self, x: np.ndarray, side: int, steps: list, gradient: np.ndarray, into: dict) -> None:
        """Add one direction's weight gradients, given those of its states in reading order."""
        u = self.weights["h"][side]
        flow = np.zeros_like(gradient[0])
        for t in range(x.shape[1] - 1, -1, -1):
            h, update, reset, new, past = steps[t]
            flow = flow + gradient[t]
            d_new = flow * (1 - update) * (1 - new * new)
            d_update = flow * (h - new) * update * (1 - update)
            d_reset = d_new * past * reset * (1 - reset)
            own = np.concatenate([d_update, d_reset, d_new], axis=1)
            hidden = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            into["x"][side] += x[:, t].T @ own
            into["b"][side] += own.sum(axis=0)
            into["h"][side] += h.T @ hidden
            flow = flow * update + hidden @ u.T

    def gradients(self, x: np.ndarray, lengths: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        kept: list = []
        error = (self.forward(x, lengths, kept) - toxic).astype(np.float32) / len(x)
        steps, states, attention, pooled = kept
        into = {name: np.zeros_like(w) for name, w in self.weights.items()}
        into["out"] += pooled.T @ error
        into["bias"] += error.sum()
        d_pooled = error[:, None] * self.weights["out"]
        d_scores = attention * (np.einsum("tnh,nh->tn", states, d_pooled) - (pooled * d_pooled).sum(axis=1))
        into["attend"] += np.einsum("tn,tnh->h", d_scores, states)
        d_states = attention[:, :, None] * d_pooled + d_scores[:, :, None] * self.weights["attend"]
        self._unread(x, 0, steps[0], d_states[:, :, :HIDDEN], into)
        self._unread(x[:, ::-1], 1, steps[1], d_states[::-1, :, HIDDEN:], into)
        return into

    def fit(self, x: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, steps: int = STEPS) -> None:
        """Adam over shuffled batches, with the same order on every run."""
        rng, size, step = np.random.default_rng(1), min(256, len(x)), 0
        means = {k: np.zeros_like(w) for k, w in self.weights.items()}
        squares = {k: np.zeros_like(w) for k, w in self.weights.items()}
        while step < steps:
            order = rng.permutation(len(x))
            for low in range(0, len(x) - size + 1, size):
                part, step = order[low:low + size], step + 1
                for name, g in self.gradients(x[part], lengths[part], toxic[part]).items():
                    means[name] += 0.1 * (g - means[name])
                    squares[name] += 0.001 * (g * g - squares[name])
                    self.weights[name] -= (RATE * means[name] / (1 - 0.9**step)
                                           / (np.sqrt(squares[name] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


@dataclass
class ToxicityModel:
    """Evidence tables and a trained network; without labels of both kinds, a fixed score."""

    evidence: Evidence | None
    network: Network | None
    fixed: float = 0.0

    def window_inputs(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(inputs of every word and of padding, first word there, length and text of each window)."""
        numbers: dict[bytes, int] = {}
        ids = [[numbers.setdefault(w, len(numbers)) for w in words] for words in texts]
        flat = np.array([i for own in ids for i in own] + [len(numbers)] * WINDOW, dtype=np.int64)
        rows = np.vstack([self.evidence.inputs(list(numbers)) if numbers else np.zeros((0, INPUTS), np.float32),
                          np.zeros((1, INPUTS), np.float32)])
        starts, owners, lengths, low = [], [], [], 0
        for n, own in enumerate(ids):
            first = windows(len(own))
            starts.append(first + low)
            owners.append(np.full(len(first), n))
            lengths.append(np.full(len(first), min(len(own), WINDOW)))
            low += len(own)
        return rows[flat], *map(np.concatenate, (starts, lengths, owners))

    @staticmethod
    def cut(inputs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Windows as (window, word, input), with zeros past a short text's end."""
        steps = np.arange(WINDOW)
        x = inputs[starts[:, None] + steps]
        x[steps >= lengths[:, None]] = 0
        return x

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is toxic: that of its worst window."""
        if self.network is None or not texts:
            return np.full(len(texts), self.fixed)
        inputs, starts, lengths, owners = self.window_inputs([plain_words(t) for t in texts])
        worst = np.zeros(len(texts))
        for low in range(0, len(starts), BLOCK):
            part = slice(low, low + BLOCK)
            x = self.cut(inputs, starts[part], lengths[part])
            np.maximum.at(worst, owners[part], self.network.forward(x, lengths[part]))
        return worst


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Train on labelled texts; with only one kind of label that label is every score."""
    labels = np.array(toxic, dtype=np.float32)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(None, None, float(labels.max(initial=0)))
    words = [plain_words(t) for t in texts]
    folds = min(FOLDS, len(words))
    fold = np.arange(len(words)) % folds
    inputs, sizes, targets = [], [], []
    for own in range(folds):  # each fold is fitted with the others' evidence
        counted = fold != own
        model = ToxicityModel(count_evidence([w for w, c in zip(words, counted, strict=True) if c], labels[counted]), None)
        rows, starts, lengths, owners = model.window_inputs([w for w, c in zip(words, counted, strict=True) if not c])
        sums = np.concatenate([[0], np.cumsum(np.maximum(rows[:, 0], 0) + np.maximum(rows[:, 2], 0), dtype=np.float64)])
        strength = sums[starts + lengths] - sums[starts]
        # a toxic text shows in its strongest window; that of another is the hardest to tell apart
        order = np.lexsort((strength, owners))
        last = order[np.append(np.diff(owners[order]) > 0, True)]
        inputs.append(model.cut(rows, starts[last], lengths[last]))
        sizes.append(lengths[last])
        targets.append(labels[~counted][owners[last]])
    network = Network()
    network.fit(*map(np.concatenate, (inputs, sizes, targets)))
    return ToxicityModel(count_evidence(words, labels), network)


def choose_texts(docs: DataFrame, labels: DataFrame, *, id_col: str, text_col: str, label_col: str,
                 per_class: int) -> DataFrame:
    """(toxic, text) of at most ``per_class`` different texts of each label, by the least hashes.

    Only ids and hashes are joined with the labels; whole texts are read for the
    chosen ones alone.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    joined = texts.select("id", "hash").join(marks.filter(F.col("toxic").isin(0, 1)), "id")
    different = write_table(joined.groupBy("toxic", "hash").agg(F.min("id").alias("id")), "labelled-texts")
    least = []
    for label, n in different.groupBy("toxic").count().collect():
        # hashes are spread evenly, so this keeps about twice as many rows as the sort needs
        bound = min(2**63 - 1, 2**65 * per_class // n - 2**63)
        own = different.filter((F.col("toxic") == label) & (F.col("hash") <= bound))
        least.append(own.orderBy("hash").limit(per_class))
    chosen = reduce(DataFrame.unionByName, least, different.limit(0))
    found = texts.join(F.broadcast(chosen), ["id", "hash"])
    return found.groupBy("toxic", "hash").agg(F.first("text").alias("text")).orderBy("hash", "toxic")


def fit_on_sample(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``per_class`` different texts of each label (0 or 1).

    Texts without a label are left out. The sample is collected to the driver.
    """
    sample = choose_texts(docs, labels, id_col=id_col, text_col=text_col, label_col=label_col,
                          per_class=per_class).collect()
    return fit([r["text"] for r in sample], [r["toxic"] for r in sample])


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of each text from 0 to 1; an empty or null text is scored as one without words."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.score(list(texts[low:low + BATCH])) for low in range(0, len(texts), BATCH)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, ``score``) of every row, repeated rows included."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col), toxicity_column(F.col(text_col).cast("string"), model).alias("score"))
