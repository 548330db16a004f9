"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

A text is the mean of the embeddings of its subwords (runs of bytes within a
word, with the white space beside it as a boundary mark). Embeddings and the
softmax are trained together by stochastic gradient descent. As both are linear
in the subwords, scoring adds up one precomputed row of class scores each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.text_hash import text_chunks

SUBWORD_BYTES = (2, 3, 4, 5)
BUCKET_BITS = 16
DIMENSIONS = 16
PER_LANGUAGE = 1500  # training documents of each language at most, about
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9:14] = 32


def subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every subword of every text, text by text for each length, and the text of each."""
    data = _LOWER[data]
    spaces = np.concatenate(([0], np.cumsum(data == 32)))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    value = np.zeros(len(data), dtype=np.uint32)
    found, owners = [], []
    for length in range(1, max(SUBWORD_BYTES) + 1):
        count = len(data) - length + 1
        if count <= 0:
            break
        value = value[:count] * np.uint32(0x01000193) + data[length - 1:].astype(np.uint32) + np.uint32(1)
        if length in SUBWORD_BYTES:
            # White space may only stand at either end, and no subword leaves its text.
            inner = spaces[length - 1:length - 1 + count] - spaces[1:count + 1]
            valid = (inner == 0) & (owner[:count] == owner[length - 1:])
            mixed = (value + np.uint32(length)) * np.uint32(0x9E3779B1)
            found.append((mixed >> np.uint32(32 - BUCKET_BITS))[valid])
            owners.append(owner[:count][valid])
    return (np.concatenate(found), np.concatenate(owners)) if found else (np.zeros(0, np.uint32), np.zeros(0, np.int64))


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # class scores by bucket
    bias: np.ndarray
    temperature: float = 1.0
    rejected_below: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        out = []
        for first, last, data, bounds in text_chunks(texts):
            buckets, owners = subwords(data, bounds)
            n = last - first
            total = np.bincount(owners, minlength=n)
            sums = [np.bincount(owners, weights=self.scores[:, c][buckets], minlength=n) for c in range(len(self.languages))]
            out.append(np.stack(sums, axis=1) / np.maximum(total, 1)[:, None] + self.bias)
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _windows(texts: list[str], rng: np.random.Generator) -> list[str]:
    """Random stretches of 1 to 200 words from anywhere in each text, so that short texts are learned as well."""
    out = []
    for text in texts:
        words = text.split()
        for most in (4, 30, 200):
            length = int(rng.integers(1, most + 1))
            first = int(rng.integers(0, max(1, len(words) - length + 1)))
            out.append(" ".join(words[first:first + length]))
    return out


def train_language_model(sample: pd.DataFrame, epochs: int = 4, rate: float = 4.0, seed: int = 1) -> LanguageModel:
    """Fit on ``sample(text, label)``; a fifth of the rows calibrates scores and rejection.

    The temperature minimises the log loss of the calibration rows. The
    rejection score is the lowest one of a rightly classified calibration text,
    and never above 0.5.
    """
    sample = sample[sample["text"].notna()]
    languages = sorted(sample["label"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    held = order[:len(order) // 5] if len(order) >= 50 else order
    fit = order[len(order) // 5:] if len(order) >= 50 else order

    def examples(rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        labels = np.searchsorted(languages, sample["label"].to_numpy()[rows])
        return _windows(sample["text"].iloc[rows].tolist(), rng), np.repeat(labels, 3)

    texts, labels = examples(fit)
    features = []
    for _, last, data, bounds in text_chunks(pa.array(texts, pa.large_string())):
        buckets, owners = subwords(data, bounds)
        keys, counts = np.unique(owners.astype(np.int64) << BUCKET_BITS | buckets, return_counts=True)
        cuts = np.searchsorted(keys, np.arange(1, len(bounds)) << BUCKET_BITS)
        parts = zip(np.split(keys & ((1 << BUCKET_BITS) - 1), cuts[:-1]), np.split(counts, cuts[:-1]))
        features += [(b, (c / max(1, c.sum())).astype(np.float32)) for b, c in parts]
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    steps, step = epochs * len(features), 0
    for _ in range(epochs):
        for i in rng.permutation(len(features)):
            buckets, share = features[i]
            now = rate * (1 - step / steps)
            step += 1
            if not len(buckets):
                continue
            mean = share @ embeddings[buckets]
            error = _softmax(mean @ weights + bias)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= 0.1 * now * np.outer(mean, error)
            bias -= 0.01 * now * error
            embeddings[buckets] -= now * share[:, None] * back
    model = LanguageModel(languages, embeddings @ weights, bias)
    texts, labels = examples(held)
    logits = model.logits(pa.array(texts, pa.large_string()))
    row = np.arange(len(labels))
    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(
        np.maximum(_softmax(logits / t)[row, labels], 1e-12)).sum()))
    best = _softmax(logits / model.temperature)
    right = best.max(axis=1)[best.argmax(axis=1) == labels]
    model.rejected_below = min(0.5, float(right.min())) if len(right) else 0.0
    return model


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct ``lang, score, rejected`` for each whole text.

    ``lang`` is the likeliest learned language and ``score`` its calibrated
    probability; a text scored below the model's rejection score is rejected.
    Null, empty and letterless texts, and all texts under a model without
    languages, give ``und`` with score 0 and are rejected.
    """
    @F.arrow_udf("lang string, score double, rejected boolean")
    def guess(texts: pa.Array) -> pa.Array:
        lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], dtype=bool)
        names, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        if model.languages and len(texts):
            likely = model.probabilities(texts)
            names[lettered] = np.array(model.languages, dtype=object)[likely.argmax(axis=1)][lettered]
            score[lettered] = likely.max(axis=1)[lettered]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(~lettered | (score < model.rejected_below))],
            names=["lang", "score", "rejected"])

    return guess(text)
