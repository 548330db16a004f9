"""Text quality by a factorisation machine over words, structure and metadata.

Each text has sparse features: its hashed words, its structure statistics in
steps, and steps of its recorded length. The model adds a weight per feature and
a low-rank interaction of every pair of features, which the identity
``sum_ij <v_i, v_j> x_i x_j = ((sum v x)^2 - sum v^2 x^2) / 2`` scores in linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm.text_hash import text_chunks, word_hashes

WORD_BITS = 16
FACTORS = 8
STEPS = 12  # steps of each statistic
PER_LABEL = 3000  # training documents of each label at most, about

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, [32, *range(9, 14)])
_MARK = ~(_LETTER | _DIGIT | _SPACE)
_PLAIN = np.isin(_BYTES, [ord(c) for c in ".,;:'\"-()?"])
#: Byte classes whose share of a text is a statistic; the last ones are marks that prose has few of.
_CLASSES = [_UPPER, _DIGIT, _SPACE, _MARK, _MARK & ~_PLAIN, _BYTES == 10]
_STATISTICS = len(_CLASSES) + 4
FEATURES = (1 << WORD_BITS) + _STATISTICS * STEPS


def features(data: np.ndarray, bounds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows ``text, feature, value`` of many texts, ordered by text.

    ``lengths`` are the recorded text lengths, NaN where unknown. The words of a
    text have values whose squares sum to one; each statistic marks its step.
    """
    n = len(bounds) - 1
    words, at = word_hashes(data, bounds)
    counts = np.diff(at)
    owner = np.repeat(np.arange(n), counts)
    keys, times = np.unique(owner << WORD_BITS | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    text = keys >> WORD_BITS
    value = np.sqrt(times / np.maximum(counts, 1)[text])
    size = np.maximum(np.diff(bounds), 1)
    shares = [np.diff(np.concatenate(([0], np.cumsum(kind[data])))[bounds]) / size for kind in _CLASSES]
    distinct = np.bincount(text, minlength=n) / np.maximum(counts, 1)
    steps = [np.sqrt(share) * STEPS for share in shares]
    steps += [distinct * STEPS, size / np.maximum(counts, 1) / 2, np.log2(size) / 2,
              np.where(np.isnan(lengths), STEPS - 1, np.log2(np.maximum(np.nan_to_num(lengths), 1)) / 2)]
    marks = np.stack([np.clip(s, 0, STEPS - 1).astype(np.int64) + i * STEPS for i, s in enumerate(steps)], axis=1)
    rows = np.concatenate([text, np.repeat(np.arange(n), _STATISTICS)])
    order = np.argsort(rows, kind="stable")
    return (rows[order], np.concatenate([keys & ((1 << WORD_BITS) - 1), marks.ravel() + (1 << WORD_BITS)])[order],
            np.concatenate([value, np.full(n * _STATISTICS, 0.5)])[order].astype(np.float32))


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Probability of good quality for each whole text."""
        out = [np.zeros(0)]
        for first, last, data, bounds in text_chunks(texts):
            rows, columns, x = features(data, bounds, lengths[first:last])
            starts = np.searchsorted(rows, np.arange(last - first))
            part = self.factors[columns] * x[:, None]
            summed = np.add.reduceat(part, starts, axis=0)
            squares = np.add.reduceat(part * part, starts, axis=0)
            total = self.bias + np.add.reduceat(self.weights[columns] * x, starts) + (summed ** 2 - squares).sum(axis=1) / 2
            out.append(1 / (1 + np.exp(-np.clip(total, -50, 50))))
        return np.concatenate(out)


def train_quality_model(sample: pd.DataFrame, counts: dict, epochs: int = 6, rate: float = 0.1,
                        seed: int = 1) -> QualityModel:
    """Fit on ``sample(text, length, label)`` by adaptive gradient steps on the log loss.

    ``counts`` has all rows' number per label: the balanced sample's intercept
    is shifted back to these frequencies. Without rows of both labels the score
    is the same for every text.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(FEATURES, dtype=np.float32)
    factors = rng.normal(0, 0.05, (FEATURES, FACTORS)).astype(np.float32)
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad or sample["label"].nunique() < 2:
        return QualityModel(float(np.log((good + 1) / (bad + 1))), weights, factors * 0)
    labels = sample["label"].to_numpy()
    lengths = sample["length"].to_numpy(dtype=float, na_value=np.nan)
    examples = []
    for first, last, data, bounds in text_chunks(pa.array(sample["text"], pa.large_string())):
        rows, columns, x = features(data, bounds, lengths[first:last])
        cuts = np.searchsorted(rows, np.arange(1, last - first))
        examples += zip(np.split(columns, cuts), np.split(x, cuts))
    bias = 0.0
    seen_w, seen_f = np.full(FEATURES, 1e-2, np.float32), np.full((FEATURES, FACTORS), 1e-2, np.float32)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            columns, x = examples[i]
            own = factors[columns]
            part = own * x[:, None]
            summed = part.sum(axis=0)
            total = bias + weights[columns] @ x + ((summed ** 2).sum() - (part * part).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(total, -50, 50))) - labels[i]
            step = error * x + 1e-4 * weights[columns]
            seen_w[columns] += step * step
            weights[columns] -= rate * step / np.sqrt(seen_w[columns])
            step = error * x[:, None] * (summed - part) + 1e-4 * own
            seen_f[columns] += step * step
            factors[columns] -= rate / 2 * step / np.sqrt(seen_f[columns])
            bias -= rate / 10 * error
    drawn = np.bincount(labels.astype(int), minlength=2)
    return QualityModel(bias + float(np.log(good / bad) - np.log(drawn[1] / drawn[0])), weights, factors)


def quality_score(text: Column, length: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that each whole text is of good quality; null reads as empty text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts, lengths.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)))

    return score(text, length)
