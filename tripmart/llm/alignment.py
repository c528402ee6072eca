"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end at one place, the
text falls into groups, and tokens that share bytes are linked.  How many
documents hold a pair of linked ids tells how firmly the two belong together.

Each distinct text is tokenised and aligned once, and its links count once for
every document that repeats it.  Counts of frequent pairs reach the texts by a
broadcast of bounded size, those of rare pairs by a shuffle, so no common pair
is ever gathered in one task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripmart.llm.components import stored
from tripmart.llm.texts import column
from tripmart.operators.joins import spread_join

FREQUENT_PAIRS = 1_000_000  # pairs whose counts are broadcast, at most
CACHED_WORDS = 250_000
ROWS_AT_ONCE = 256

# Before a single space or line end within a text: no token of either kind reaches across.
_WORD_EDGE = re.compile(r"(?<=\S)(?=[ \n]\S)")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes are numbered from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


class Aligner:
    """Tokens, groups and links of many texts at once.

    The first tokenizer is byte-level; the second marks spaces and falls back to
    bytes.  Both cut a word and the white space before it alike wherever it stands, so a
    text's tokens are those of its words in a row, and each word is tokenised once.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.first = Tokenizer.from_str(byte_level_json)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_proto=piece_model)
        letters = byte_letters()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(letters.get(letter, 0) for letter in token)
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode("utf-8")
            for i, piece in enumerate(map(self.second.id_to_piece, range(len(self.second))))
        ]
        self.widths = [np.array(list(map(len, table))) for table in (self.first_bytes, self.second_bytes)]
        # A written id is followed by a comma, or by the mark that ends its side of a group.
        self.written = [b"%d%c" % (i, mark) for i in range(max(map(len, self.widths))) for mark in b",|;"]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words; None for a word that a tokenizer alters.

        The second tokenizer puts a space before what it is given, so that of a
        word is left to it, and the token that it adds before a line end is dropped.
        """
        first = self.first.encode_batch_fast(words, add_special_tokens=False)
        second = self.second.encode([word.removeprefix(" ") for word in words], num_threads=1)
        for word, a, b in zip(words, first, second, strict=True):
            a, b, text = a.ids, b[word[0] != " " :], word.encode("utf-8")
            same = b"".join([self.first_bytes[i] for i in a]) == text == b"".join([self.second_bytes[i] for i in b])
            self.known[word] = (pack(f"<{len(a)}I", *a), pack(f"<{len(b)}I", *b)) if same else None

    def _tokens(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        split = [_WORD_EDGE.split(" " + text) for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn(list(set().union(*split).difference(self.known)))
        found = []
        for words in split:
            ids = list(map(self.known.__getitem__, words))
            found.append((b"", b"") if None in ids else tuple(map(b"".join, zip(*ids, strict=True))))
        return found

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
        """Measures (tokens of both, groups, links) and written groups of each text, then all distinct pairs of a text.

        A pair is a row (text, first id, second id, times).  A text that a tokenizer alters has no tokens.
        """
        tokens = self._tokens(texts)
        ids = [np.frombuffer(b"".join(side), dtype="<u4").astype(np.int64) for side in zip(*tokens, strict=True)]
        ends = [np.cumsum(width[i]) - 1 for width, i in zip(self.widths, ids, strict=True)]
        size = int(ends[0][-1]) + 1 if len(ids[0]) else 0
        stops = [np.zeros(size, dtype=bool) for _ in ends]  # per byte: does a token end here?
        for stop, end in zip(stops, ends, strict=True):
            stop[end] = True
        first_of = np.cumsum([0, *(len(a) // 4 for a, _ in tokens)])  # where each text's first tokens begin
        starts = np.concatenate([[0], ends[0] + 1])[first_of]  # and its bytes

        # Two tokens that share bytes stop sharing them where the first of them ends: one link per stop.
        at = np.flatnonzero(stops[0] | stops[1])
        linked = [i[(np.cumsum(stop) - stop)[at]] for i, stop in zip(ids, stops, strict=True)]
        text = np.searchsorted(starts, at, side="right") - 1
        vocabulary = len(self.second_bytes)
        codes = np.sort((text * len(self.first_bytes) + linked[0]) * vocabulary + linked[1])
        edges = np.flatnonzero(np.diff(codes, prepend=-1))
        rest, second = np.divmod(codes[edges], vocabulary)
        pairs = np.stack([*np.divmod(rest, len(self.first_bytes)), second, np.diff(edges, append=len(codes))])

        # Written groups: first ids, then second ids of each group.
        both = stops[0] & stops[1]
        group = np.cumsum(both) - both
        order = np.argsort(np.concatenate([2 * group[ends[0]], 2 * group[ends[1]] + 1]), kind="stable")
        marks = np.concatenate([3 * ids[0] + both[ends[0]], 3 * ids[1] + 2 * both[ends[1]]])[order]
        upto = np.cumsum([0, *((len(a) + len(b)) // 4 for a, b in tokens)])
        groups = [b"".join(map(self.written.__getitem__, marks[i:j].tolist()))[:-1] for i, j in zip(upto, upto[1:], strict=False)]

        counts = [np.bincount(np.searchsorted(starts, np.flatnonzero(stop), side="right") - 1, minlength=len(texts)) for stop in (*stops, both)]
        return np.stack([*counts, np.bincount(text, minlength=len(texts))]), groups, pairs[0], pairs[1:]


@lru_cache(maxsize=1)
def shared_aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # every core already has a task of its own
    return Aligner(byte_level_json, piece_model)


def aligned_texts(texts: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """Alignment of every row of (text, copies).

    Returns text_key (the text's SHA-256), copies, n_a, n_b, n_groups, n_links,
    groups_sha256 and links, an array of distinct pairs (a, b) with the times
    they occur in the text.
    """
    shared = texts.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = column(part, "text").to_pylist()
                measures, groups, owner, pairs = aligner.align(rows)
                keys = [sha256(text.encode("utf-8")).digest() for text in rows]
                digests = [sha256(group).hexdigest() if group else "" for group in groups]
                offsets = np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32)
                links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in pairs], ["a", "b", "times"])
                columns = [pa.array(keys, pa.binary()), column(part, "copies"), *map(pa.array, measures), pa.array(digests)]
                names = ["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(offsets), links)], names)

    schema = (
        "text_key binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "links array<struct<a: int, b: int, times: int>>"
    )
    return texts.select("text", "copies").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair of ids linked: a, b, n_docs and best (1 if no other pair of ``a`` has more)."""
    pairs = aligned.select("copies", F.inline("links")).groupBy("a", "b").agg(F.sum("copies").alias("n_docs"))
    pairs = stored(pairs, "pairs")
    highest = pairs.groupBy("a").agg(F.max("n_docs").alias("highest"))  # one row per id of the first vocabulary
    return pairs.join(F.broadcast(highest), "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("highest")).cast("int").alias("best"))


def _link_sums(links: DataFrame, pairs: DataFrame, frequent_pairs: int) -> DataFrame:
    """Sums over the links of each text: text_id, n_best, count_sum.

    The pairs that most documents hold, at most ``frequent_pairs``, are
    broadcast; links of the others meet their counts in a shuffle, where no pair
    has many rows.
    """
    level = F.floor(F.log2("n_docs"))
    sizes = sorted(((row["level"], row["count"]) for row in pairs.groupBy(level.alias("level")).count().collect()), reverse=True)
    frequent = [at for at, total in zip(dict(sizes), accumulate(n for _, n in sizes), strict=True) if total <= frequent_pairs]
    common = F.broadcast(pairs.where(level.isin(frequent)))
    met = links.join(common, ["a", "b"])
    if len(frequent) < len(sizes):
        rest = links.join(common, ["a", "b"], "left_anti").join(pairs.where(~level.isin(frequent)), ["a", "b"])
        met = met.unionByName(rest)
    return met.groupBy("text_id").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))


def align_tokenizers(
    docs: DataFrame,
    byte_level_json: str,
    piece_model: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_pairs: int = FREQUENT_PAIRS,
) -> DataFrame:
    """How two tokenizers align in every document; one row per row of ``docs``.

    Returns the id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose
    pair is the most widespread one of its first id), count_sum (over the links,
    the documents that hold the pair) and groups_sha256 of the groups in writing,
    such as ``5,7|9;3|2,4``.  A text that is null, empty or altered by a tokenizer
    has zeros and an empty digest.  Rows with an equal id are documents of their own.
    """
    text = F.col(text_col)
    distinct = docs.where(text != "").groupBy(text.alias("text")).agg(F.count("*").alias("copies"))
    aligned = aligned_texts(distinct, byte_level_json, piece_model)
    aligned = stored(aligned.withColumn("text_id", F.monotonically_increasing_id()), "aligned")
    sums = _link_sums(aligned.select("text_id", F.inline("links")), stored(pair_counts(aligned), "pair-counts"), frequent_pairs)
    measures = aligned.drop("links", "copies").join(sums, "text_id").drop("text_id")
    keyed = docs.select(F.col(id_col).alias("id"), F.when(text != "", F.unhex(F.sha2(text, 256))).alias("key"))
    found = spread_join(stored(keyed, "keys"), measures, "key", "text_key", "left")
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return found.select(F.col("id").alias(id_col), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
