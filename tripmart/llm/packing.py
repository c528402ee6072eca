"""Packing tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces; the rest of each
document is packed whole.  Packing follows the sum-of-squares rule: a piece
goes where the sum of squares of the numbers of open bins per residual gap
becomes smallest, which keeps gaps of every size at hand and so fills bins to
the brim.  Pieces are packed in blocks of a few thousand documents, each in
one task.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripmart.llm.texts import column, values

BLOCK_DOCUMENTS = 16_384
CACHED_WORDS = 100_000
LASTING_WORDS = 30_000
CACHED_WORD_BYTES = 64


class _ByteLetters(dict):
    """str.translate table from a character to the letters that stand for its UTF-8 bytes in a vocabulary."""

    def __missing__(self, code: int) -> str:
        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


def drop_latest(known: dict, lasting: int) -> None:
    """Keep the first ``lasting`` entries only.  Frequent words are met early, so these stay."""
    first = list(islice(known.items(), lasting))
    known.clear()
    known.update(first)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """A function from a UTF-8 text to its ids as unsigned little-endian 32-bit numbers.

    For tokenizers that ignore case, drop white space, never join characters
    across it and split letters from other marks, a text's ids are those of its
    words in a row.  Words repeat, so each is encoded once and kept for all
    texts of the process; when the store is full, only the words met first stay.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model, letters = tokenizer.model, _ByteLetters()
    known: dict[bytes, bytes] = {}

    def ids_of(word: bytes) -> bytes:
        text = word.decode("utf-8")
        low = text.lower()
        if low.isalpha() and "\u03a3" not in text and is_normalized("NFC", low):  # letters alone are one unit of the vocabulary's model
            ids = [token.id for token in model.tokenize(low.translate(letters))]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    marks = {stop: ids_of(stop) for stop in (b".", b",")}

    def encode(text: bytes) -> bytes:
        if b"<|" not in text:  # special tokens are told by their case
            text = text.lower()
        words = text.split()  # ASCII white space only; other spaces are the tokenizer's matter
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > CACHED_WORDS:
                drop_latest(known, LASTING_WORDS)
        long = []
        for word in words:
            if word not in known:
                base, mark = (word[:-1], word[-1:]) if word[-1:] in marks and word[-2:-1].isalpha() else (word, b"")
                known[word] = (known.get(base) or ids_of(base)) + marks.get(mark, b"")
                if len(word) > CACHED_WORD_BYTES:
                    long.append(word)
        out = b"".join(map(known.__getitem__, words))
        for word in long:
            del known[word]
        return out

    return encode


def token_pieces(
    docs: DataFrame, tokenizer_json: str, sequence_tokens: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's pieces of at most ``sequence_tokens`` ids: id, piece, start, length, ids_crc32.

    A document's ids are those of its text, then ``end_id``; a null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType.simpleString()
    last = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before, own = word_encoder(shared.value), None, []
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(values(batch, "text")):
                text = text or ""
                if text != before:  # a repeated document follows itself, and is cut once
                    ids, before = encode(text.encode("utf-8")) + last, text
                    parts = ((at, ids[at : at + 4 * sequence_tokens]) for at in range(0, len(ids), 4 * sequence_tokens))
                    own = [(piece, at // 4, len(part) // 4, zlib.crc32(part)) for piece, (at, part) in enumerate(parts)]
                rows += [row] * len(own)
                pieces += own
            columns = np.array(pieces, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([column(batch, "id").take(pa.array(rows, pa.int64())), *map(pa.array, columns)], ["id", "piece", "start", "length", "ids_crc32"])

    schema = f"id {id_type}, piece long, start long, length long, ids_crc32 long"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, in the given order.

    Filling a gap g with a piece of length s changes the sum of squares by
    2 * (open[g - s] - open[g] + 1), and a perfect fit by 1 - 2 * open[g].  Ties
    go to the tightest gap.  A new bin is opened only when no gap is wide enough.
    """
    open_bins = np.zeros(capacity + 1, dtype=np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        here = open_bins[size:]
        change = 2 * (open_bins[: capacity + 1 - size] - here + 1)
        change[0] -= 1
        change[here == 0] = np.iinfo(np.int64).max
        gap = size + int(change.argmin())
        if here[gap - size]:
            chosen = by_gap[gap].pop()
            open_bins[gap] -= 1
        else:
            chosen, gap, made = made, capacity, made + 1
        bins[i], offsets[i] = chosen, capacity - gap
        if gap > size:
            by_gap[gap - size].append(chosen)
            open_bins[gap - size] += 1
    return bins, offsets


def pack_documents(
    docs: DataFrame, tokenizer_json: str, sequence_tokens: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every piece of every document in a sequence.

    Returns id, piece, start, length, ids_crc32, sequence_id and offset.  Pieces
    of a sequence follow each other without a gap from offset 0.  Documents of
    equal id are packed each on its own.  No documents give no rows.
    """
    blocks = max(1, math.ceil(docs.count() / BLOCK_DOCUMENTS))
    pieces = token_pieces(docs, tokenizer_json, sequence_tokens, end_id, id_col, text_col)
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = sum_of_squares(table["length"].to_numpy(), sequence_tokens)
        first = table["block"][0].as_py() << 40 if len(table) else 0
        return table.drop_columns(["block"]).append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))

    schema = f"{pieces._jdf.schema().toDDL()}, sequence_id long, offset long"
    return dealt.groupBy("block").applyInArrow(place, schema).withColumnRenamed("id", id_col)
