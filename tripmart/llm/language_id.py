"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords: the byte n-grams of
its words, word boundaries included, hashed into a fixed number of buckets.
A linear softmax on that average gives the language.  Both are trained by
stochastic gradient descent in numpy.  As the softmax is linear, embeddings
and weights fold into one table of logits per bucket, which makes scoring a
whole corpus a matter of table look-ups.

Confidence is calibrated on held-back texts by a temperature, and a text is
marked as uncertain below the confidence at which accepted texts are right
often enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.texts import SPACE, WORD_BYTES, column, lower_bytes, text_slices

UNDETERMINED = "und"
NGRAMS = (2, 3, 4)
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 4
RATE = 8.0
TARGET_PRECISION = 0.99

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    logits: np.ndarray  # language x bucket
    temperature: float
    reject_below: float


def subword_buckets(data: np.ndarray) -> list[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram at every position."""
    low = lower_bytes(data)
    low[~WORD_BYTES[low] | ((low >= ord("0")) & (low <= ord("9")))] = SPACE
    wide = low.astype(np.uint32)
    buckets = []
    for n in NGRAMS:
        if len(wide) < n:
            buckets.append(np.zeros(0, dtype=np.int64))
            continue
        packed = np.zeros(len(wide) - n + 1, dtype=np.uint32)
        for i in range(n):
            packed = packed << np.uint32(8) | wide[i : len(wide) - n + 1 + i]
        mixed = (packed ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        mixed ^= mixed >> np.uint32(15)
        buckets.append(((mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64))
    return buckets


def average_logits(data: np.ndarray, offsets: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Mean logits of every row over all its subwords; rows too short for one get zeros."""
    rows = len(offsets) - 1
    total, count = np.zeros((rows, len(logits))), np.zeros(rows)
    for n, buckets in zip(NGRAMS, subword_buckets(data), strict=True):
        first, last = offsets[:-1], offsets[1:] - n + 1  # n-grams that lie within the row
        full = last > first
        if not full.any():
            continue
        edges = np.column_stack([first[full], last[full]]).ravel()
        stops = np.minimum(edges, len(buckets))
        for k, table in enumerate(logits):
            total[full, k] += np.add.reduceat(np.append(table[buckets], 0.0), stops)[::2]
        count[full] += (last - first)[full]
    return total / np.maximum(count, 1)[:, None]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language(sample: pd.DataFrame, seed: int = 7) -> LanguageModel:
    """Train on texts with their language (columns text and label).

    Every fifth text is held back for calibration.  Training looks at pieces of
    different lengths from all over a text, so that short texts score well too.
    """
    languages = tuple(sorted(sample["label"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((0, 1 << BUCKET_BITS)), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    texts = [np.frombuffer(text.encode("utf-8"), dtype=np.uint8) for text in sample["text"]]
    target = np.array([languages.index(x) for x in sample["label"]])
    held = np.arange(len(texts)) % 5 == 4

    pieces = []
    for text, y in ((texts[i], target[i]) for i in np.flatnonzero(~held)):
        for length in (24, 96, 384):
            start = int(rng.integers(0, max(1, len(text) - length)))
            buckets = np.concatenate(subword_buckets(text[start : start + length]))
            if len(buckets):
                ids, times = np.unique(buckets, return_counts=True)
                pieces.append((ids, (times / len(buckets)).astype(np.float32), y))
    steps, done = EPOCHS * len(pieces), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(pieces)):
            ids, share, y = pieces[i]
            mean = share @ embed[ids]
            error = _softmax(mean @ weights)
            error[y] -= 1
            rate = np.float32(RATE * (1 - done / steps))
            back = weights @ error
            weights -= rate * 0.1 * np.outer(mean, error)
            embed[ids] -= rate * np.outer(share, back)
            done += 1
    logits = np.ascontiguousarray((embed @ weights).T.astype(np.float64))

    short = [text[i : i + 64] for text in (texts[j] for j in np.flatnonzero(held)) for i in (0, max(0, len(text) - 64))]
    truth = np.repeat(target[held], 2)
    if not len(truth):
        return LanguageModel(languages, logits, 1.0, 0.0)
    raw = np.vstack([average_logits(text, np.array([0, len(text)]), logits) for text in short])
    loss = lambda t: -np.log(np.maximum(_softmax(raw * t)[np.arange(len(truth)), truth], 1e-12)).mean()
    temperature = min(np.geomspace(0.1, 30, 60), key=loss)
    chance = _softmax(raw * temperature)
    best, right = chance.max(axis=1), chance.argmax(axis=1) == truth
    order = np.argsort(-best)
    precise = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= TARGET_PRECISION)
    return LanguageModel(languages, logits, float(temperature), float(best[order][precise[-1]]) if len(precise) else 1.0)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, lang_pred, score, confident.

    ``score`` is the calibrated probability of the language named.  Texts that
    are null or have no letter get ``und`` with score 0; so does every text if
    the model knows no language.  ``confident`` is false for texts to reject.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = column(batch, "text")
            letters = np.array([bool(_LETTER.search(text or "")) for text in texts.to_pylist()], dtype=bool)
            best, score = np.full(len(letters), len(model.languages)), np.zeros(len(letters))
            if model.languages:
                for row, data, offsets in text_slices(texts):
                    chance = _softmax(average_logits(data, offsets, model.logits) * model.temperature)
                    rows = slice(row, row + len(chance))
                    best[rows], score[rows] = chance.argmax(axis=1), chance.max(axis=1)
            best[~letters], score[~letters] = len(model.languages), 0.0
            yield pa.RecordBatch.from_arrays(
                [column(batch, "id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(letters & (score >= model.reject_below))],
                ["id", "lang_pred", "score", "confident"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, lang_pred string, score double, confident boolean"
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)
