"""Text quality from compression.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text that resembles the good ones compresses
better with the good dictionary.  The difference of the two compressed sizes,
divided by the larger of them, is the main feature; how far the text shrinks
at all shows empty repetition, which either dictionary compresses equally
well.  A logistic regression turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.logistic import Logistic, fit_logistic
from tripmart.llm.texts import column, values

DICTIONARY_BYTES = 32_768
PIECE_BYTES = 2_048
PIECES_PER_DICTIONARY = 3_000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Serialised dictionaries and the calibration; small enough to ship to every task."""

    good: bytes
    bad: bytes
    usual_ratio: float
    calibration: Logistic

    def features(self, texts: list[bytes]) -> np.ndarray:
        sizes = np.array([[len(text) for text in texts]] + [
            [len(compress(text)) for text in texts] for compress in (_compressor(self.good), _compressor(self.bad))
        ], dtype=float).reshape(3, -1)
        return size_features(sizes, self.usual_ratio)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return self.calibration.predict(self.features(texts))


def size_features(sizes: np.ndarray, usual_ratio: float) -> np.ndarray:
    """Normalised size difference, and log of the shrinkage beyond the usual one."""
    raw, good, bad = sizes
    difference = (bad - good) / np.maximum(np.maximum(good, bad), 1)
    ratio = np.where(raw > 0, good / np.maximum(raw, 1), usual_ratio)
    return np.column_stack([difference, np.log(np.clip(ratio / usual_ratio, 1e-6, 1.0))])


def _compressor(dictionary: bytes):
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False).compress


def build_dictionary(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary of pieces of the texts; raw content when there are too few to train on."""
    pieces = [text[i : i + PIECE_BYTES] for text in texts for i in range(0, len(text), PIECE_BYTES)]
    pieces = pieces[:: max(1, len(pieces) // PIECES_PER_DICTIONARY)]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:] or b"\n" * 8


def fit_quality(sample: pd.DataFrame) -> QualityModel:
    """Fit on labelled texts (columns text and label, 1 for good).

    Even rows build the dictionaries and odd rows calibrate, so that the
    calibration sees texts that no dictionary holds.
    """
    texts = [text.encode("utf-8") for text in sample["text"]]
    labels = sample["label"].to_numpy(dtype=float)
    build = np.arange(len(texts)) % 2 == 0
    chosen = lambda label: [text for text, use, y in zip(texts, build, labels, strict=True) if use and y == label]
    good, bad = build_dictionary(chosen(1)), build_dictionary(chosen(0))
    rest = [text for text, use in zip(texts, build, strict=True) if not use]
    compress = _compressor(good)
    ratios = [len(compress(text)) / len(text) for text, use, y in zip(texts, build, labels, strict=True) if not use and y == 1 and text]
    draft = QualityModel(good, bad, float(np.quantile(ratios, 0.1)) if ratios else 1.0, fit_logistic(np.zeros((0, 2)), np.zeros(0)))
    return QualityModel(good, bad, draft.usual_ratio, fit_logistic(draft.features(rest), labels[~build], ridge=1e-3))


def _batch_scores(model: QualityModel) -> Callable[[pa.RecordBatch, str], np.ndarray]:
    compressors = _compressor(model.good), _compressor(model.bad)

    def scores(batch: pa.RecordBatch, name: str) -> np.ndarray:
        texts = ((text or "").encode("utf-8") for text in values(batch, name))
        sizes = np.array([(len(raw), *(len(compress(raw)) for compress in compressors)) for raw in texts], dtype=float)
        return model.calibration.predict(size_features(sizes.reshape(-1, 3).T, model.usual_ratio))

    return scores


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the probability that its text is good.

    Null and empty texts get the score of an empty text; whole texts are
    compressed, however long.  Other columns of ``docs`` are not carried.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _batch_scores(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([column(batch, "id"), pa.array(scores(batch, "text"))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, least_score: float, text_col: str = "text") -> DataFrame:
    """The documents whose text scores at least ``least_score``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _batch_scores(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(scores(batch, text_col) >= least_score))

    return docs.mapInArrow(keep, docs.schema)
