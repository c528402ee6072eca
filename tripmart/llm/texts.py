"""Whole texts as flat byte buffers, for vectorised work inside Arrow tasks.

A batch of texts is one contiguous UTF-8 buffer plus row offsets.  Operators
that look at every byte or word of a corpus work on that buffer with numpy
instead of looping over characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SPACE = 0x20
TWO_BYTE_LATIN = 0xC3

# Lower case for ASCII letters; every other byte maps to itself.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes of words: ASCII letters and digits, and all bytes of multi-byte characters.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[128:] = True
for _first, _last in ("09", "AZ", "az"):
    WORD_BYTES[ord(_first) : ord(_last) + 1] = True


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def values(batch: pa.RecordBatch, name: str) -> Iterator:
    """A column's values as Python objects, one at a time."""
    return (value.as_py() for value in column(batch, name))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of ``texts`` as (first row, bytes, row offsets).

    A slice ends once it holds ``slice_bytes``; a longer text is a slice of its
    own, never cut.  A null text is an empty one.
    """
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(ends, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right"))
        stop = min(max(stop - 1, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """The buffer with ASCII and accented Latin capitals in lower case."""
    low = _LOWER[data]
    if len(low) > 1:
        second = low[1:]
        capital = (low[:-1] == TWO_BYTE_LATIN) & (second >= 0x80) & (second <= 0x9E) & (second != 0x97)
        second[capital] += 0x20
    return low


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes; no run crosses a row boundary."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = WORD_BYTES[data]
    edges = inside[1:] != inside[:-1]
    starts = np.flatnonzero(edges & inside[1:])
    ends = np.flatnonzero(edges & inside[:-1])
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts = np.sort(np.concatenate([starts, cuts]))
        ends = np.sort(np.concatenate([ends, cuts]))
    return starts, ends
