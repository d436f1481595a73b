"""Toxicity scores from a small recurrent network over character and word inputs.

Every word enters as the evidence that it and its first and last characters give
for toxic text, counted from labelled documents. A bidirectional gated recurrent
network reads windows of words, attention pools its states, and the pooled state
gives the window's score. A text's score is that of its most toxic window; the
windows overlap and cover the whole text.

The network is fitted in numpy on a bounded, balanced sample of labelled
documents. Texts without words, null texts included, score 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STEP = 64, 32
HIDDEN = 8
_WORD = re.compile(r"[^\W_]+")
# Character inputs: the first 3 to 6 and the last 3 and 4 characters of a word.
_ENDS = (slice(3), slice(4), slice(5), slice(6), slice(-3, None), slice(-4, None))
INPUTS = 1 + len(_ENDS)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def parts_of(word: str) -> list[tuple[int, str]]:
    """What a word is known by: itself, and its ends if it is longer than they are."""
    return [(0, word)] + [(i + 1, word[end]) for i, end in enumerate(_ENDS) if len(word) > len(word[end])]


def count_parts(texts: list[list[str]], toxic: np.ndarray) -> tuple[Counter, Counter]:
    """How many clean and how many toxic documents hold each part of a word."""
    counts, parts = (Counter(), Counter()), {}
    for words, label in zip(texts, toxic):
        own = set(words)
        for word in own:
            if word not in parts:
                parts[word] = parts_of(word)
        counts[int(label)].update(set(chain.from_iterable(map(parts.__getitem__, own))))
    return counts


def weigh_evidence(clean: Counter, toxic: Counter, share: float, smoothing: float = 2.0) -> dict[tuple[int, str], float]:
    """Smoothed log-odds that a document with a part of a word is toxic, for parts in 3 documents or more.

    ``share`` is the number of clean documents for each toxic one.
    """
    return {part: math.log((toxic[part] * share + smoothing) / (clean[part] + smoothing)) / 3
            for part in clean.keys() | toxic.keys() if clean[part] + toxic[part] >= 3}


def word_inputs(word: str, evidence: dict[tuple[int, str], float]) -> list[float]:
    row = [0.0] * INPUTS
    for part in parts_of(word):
        row[part[0]] = evidence.get(part, 0.0)
    return row


def window_rows(length: int) -> np.ndarray:
    """Positions of the words of all windows of a text, -1 past its end."""
    starts = np.arange(0, max(1, length - STEP), STEP)
    rows = starts[:, None] + np.arange(WINDOW)
    return np.where(rows < length, rows, -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Weights by name; ``f_`` reads forwards and ``b_`` backwards."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 3) -> Network:
        rng = np.random.default_rng(seed)
        weights = {}
        for way in "fb":
            weights[f"{way}_in"] = rng.normal(0, 0.4, (INPUTS, 3 * HIDDEN))
            weights[f"{way}_state"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            weights[f"{way}_bias"] = np.zeros(3 * HIDDEN)
        weights |= {"attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
        return cls(weights)

    def _read(self, inputs: np.ndarray, way: str, kept: list | None) -> np.ndarray:
        """States after each word; ``inputs`` has the axes word, window, input."""
        w, state = self.weights, np.zeros((inputs.shape[1], HIDDEN), inputs.dtype)
        given = inputs @ w[f"{way}_in"] + w[f"{way}_bias"]
        states = np.empty((*inputs.shape[:2], HIDDEN), inputs.dtype)
        for t in range(len(inputs)) if way == "f" else reversed(range(len(inputs))):
            own = state @ w[f"{way}_state"]
            gates = _sigmoid(given[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            if kept is not None:
                kept.append((t, state, keep, reset, new, own[:, 2 * HIDDEN:]))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def logits(self, inputs: np.ndarray, present: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Log-odds of each window; ``present`` marks its words (axes word, window)."""
        w, steps = self.weights, {"f": [], "b": []}
        states = np.concatenate([self._read(inputs, way, steps[way] if kept is not None else None) for way in "fb"], axis=2)
        attention = np.where(present, states @ w["attend"], -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        if kept is not None:
            kept |= {"steps": steps, "states": states, "attention": attention, "pooled": pooled}
        return pooled @ w["out"] + w["bias"][0]

    def gradients(self, inputs: np.ndarray, present: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        kept: dict = {}
        w = self.weights
        error = (_sigmoid(self.logits(inputs, present, kept)) - labels) / len(labels)
        states, attention = kept["states"], kept["attention"]
        found = {"out": kept["pooled"].T @ error, "bias": np.array([error.sum()])}
        pooled = error[:, None] * w["out"]
        share = np.einsum("nh,tnh->tn", pooled, states)
        share = attention * (share - (attention * share).sum(axis=0))
        found["attend"] = np.einsum("tn,tnh->h", share, states)
        to_states = attention[:, :, None] * pooled + share[:, :, None] * w["attend"]
        for way, own in (("f", slice(HIDDEN)), ("b", slice(HIDDEN, None))):
            given = np.zeros((*inputs.shape[:2], 3 * HIDDEN))
            found[f"{way}_state"] = np.zeros_like(w[f"{way}_state"])
            carried = np.zeros((inputs.shape[1], HIDDEN))
            for t, before, keep, reset, new, recalled in reversed(kept["steps"][way]):
                carried = carried + to_states[t, :, own]
                at_new = carried * (1 - keep) * (1 - new * new)
                at_keep = carried * (before - new) * keep * (1 - keep)
                at_reset = at_new * recalled * reset * (1 - reset)
                given[t] = np.hstack((at_keep, at_reset, at_new))
                at_own = np.hstack((at_keep, at_reset, at_new * reset))
                found[f"{way}_state"] += before.T @ at_own
                carried = carried * keep + at_own @ w[f"{way}_state"].T
            found[f"{way}_in"] = np.einsum("tni,tng->ig", inputs, given)
            found[f"{way}_bias"] = given.sum(axis=(0, 1))
        return found

    def fit(self, inputs: np.ndarray, present: np.ndarray, labels: np.ndarray, steps: int, rate: float = 0.02) -> None:
        """Adam over ``steps`` batches from shuffled passes, with a falling rate."""
        rng, size = np.random.default_rng(11), 128
        means = {k: np.zeros_like(v) for k, v in self.weights.items()}
        squares = {k: np.zeros_like(v) for k, v in self.weights.items()}
        order = np.empty(0, dtype=np.int64)
        for step in range(1, steps + 1):
            if not len(order):
                order = rng.permutation(len(labels))
            own, order = order[:size], order[size:]
            for k, g in self.gradients(inputs[:, own], present[:, own], labels[own]).items():
                means[k] += 0.1 * (g - means[k])
                squares[k] += 0.01 * (g * g - squares[k])
                self.weights[k] -= rate * (1 - step / (steps + 1)) * (means[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)


@dataclass
class Model:
    evidence: dict[tuple[int, str], float]
    network: Network


def fit_model(texts: list[str | None], toxic: np.ndarray, steps: int = 500) -> Model:
    """Fit on labelled texts.

    Each half of the texts trains the network with the evidence of the other half,
    so that it learns how far evidence holds for unseen texts. A label covers a
    whole text, so the window with the strongest evidence stands for it; clean
    texts add another window.
    """
    words = [words_of(text) for text in texts]
    half = np.zeros(len(words), dtype=bool)
    for label in (0, 1):  # either half gets its share of both labels
        half[np.flatnonzero(toxic == label)[::2]] = True
    rows, labels = [], []
    rng = np.random.default_rng(1)
    counts = {side: count_parts([words[i] for i in np.flatnonzero(half == side)], toxic[half == side])
              for side in (True, False)}

    def share(labels: np.ndarray) -> float:
        return max(1, int((labels == 0).sum())) / max(1, int((labels == 1).sum()))

    for side in (True, False):
        evidence = weigh_evidence(*counts[not side], share(toxic[half != side]))
        known: dict[str, list[float]] = {}
        for i in np.flatnonzero(half == side):
            if not words[i]:
                continue
            for word in words[i]:
                if word not in known:
                    known[word] = word_inputs(word, evidence)
            inputs = np.array([known[word] for word in words[i]] + [[0.0] * INPUTS])
            windows = window_rows(len(words[i]))
            strongest = int(np.sort(inputs.max(axis=1)[windows], axis=1)[:, -3:].sum(axis=1).argmax())
            chosen = {strongest} if toxic[i] else {strongest, int(rng.integers(len(windows)))}
            for row in windows[sorted(chosen)]:
                rows.append((inputs[row], row >= 0))
                labels.append(float(toxic[i]))
    network = Network.fresh()
    if rows:
        network.fit(np.stack([r[0] for r in rows], axis=1), np.stack([r[1] for r in rows], axis=1), np.array(labels), steps)
    whole = (counts[True][label] + counts[False][label] for label in (0, 1))
    return Model(weigh_evidence(*whole, share(toxic)), network)


class Scorer:
    """Scores texts; keeps the inputs of the words it has seen, up to a fixed number."""

    CACHED_WORDS, BATCH = 400_000, 2048

    def __init__(self, model: Model) -> None:
        self.evidence = model.evidence
        self.network = Network({k: v.astype(np.float32) for k, v in model.network.weights.items()})
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.inputs = np.zeros((self.CACHED_WORDS + 1, INPUTS), dtype=np.float32)  # the last row is no word

    def _places(self, words: list[str]) -> np.ndarray:
        known = self.places
        for word in {word for word in words if word not in known}:
            if len(known) >= len(self.inputs) - 1:
                self.inputs = np.vstack((self.inputs[:-1], np.zeros_like(self.inputs)))
            self.inputs[len(known)] = word_inputs(word, self.evidence)
            known[word] = len(known)
        return np.array([known[word] for word in words] + [-1], dtype=np.int64)

    def score(self, texts: list[str | None]) -> np.ndarray:
        scores = np.zeros(len(texts))
        waiting: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        count = 0
        for i, text in enumerate(texts):
            words = words_of(text)
            if words:
                waiting.append(self._places(words)[window_rows(len(words))])
                owners.append(np.full(len(waiting[-1]), i))
                count += len(waiting[-1])
            if count >= self.BATCH or i == len(texts) - 1 and count:
                self._flush(np.concatenate(waiting), np.concatenate(owners), scores)
                waiting, owners, count = [], [], 0
                if len(self.places) >= self.CACHED_WORDS:
                    self._forget()
        return scores

    def _flush(self, windows: np.ndarray, owners: np.ndarray, scores: np.ndarray) -> None:
        for start in range(0, len(windows), self.BATCH):
            places = windows[start:start + self.BATCH].T
            logits = self.network.logits(self.inputs[places], places >= 0)
            np.maximum.at(scores, owners[start:start + self.BATCH], _sigmoid(logits.astype(np.float64)))


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = 3000, longest: int = 20_000) -> pd.DataFrame:
    """``text`` and ``toxic`` of up to ``most`` documents of either label, chosen by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null). Documents of over
    ``longest`` characters are not used for fitting, which bounds the sample.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    # At most 2 * most rows of two numbers.
    sample = F.broadcast(chosen[0].union(chosen[1]))
    return documents.select("doc_id", "text").where(F.length("text") <= longest).join(sample, "doc_id").select(
        "doc_id", "text", F.col("toxic").cast("int").alias("toxic")).toPandas().sort_values(["doc_id", "text"])


def train(documents: DataFrame, labels: DataFrame, most: int = 3000) -> Model:
    """Fit a model on a sample of at most ``most`` documents of either label."""
    sample = labelled_sample(documents, labels, most)
    return fit_model(sample["text"].tolist(), sample["toxic"].to_numpy())


def score_documents(documents: DataFrame, model: Model, output: str = "toxicity") -> DataFrame:
    """The documents with their score (0 to 1) in a further column, which replaces one of that name."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.Series(scorer.score(texts.tolist()))

    return documents.withColumn(output, score("text"))
