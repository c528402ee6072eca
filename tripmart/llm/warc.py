"""Web archives compressed with Zstandard: one frame per record, and a shared dictionary up front.

An archive starts with a skippable frame that holds the dictionary of all its
records.  Pages with equal payloads are stored once: the page with the
smallest id is a ``response`` record, the others are ``revisit`` records that
name it and keep only their headers.

Archives are files in a folder that all executors share.  Each task writes its
own files and returns their names; a failed attempt leaves files that no name
refers to.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import stored
from tripmart.llm.texts import values
from tripmart.operators.joins import spread_join
from tripmart.sources.storage import arrow_path

DICTIONARY_MAGIC = 0x184D2A5D
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:%s>"
ARCHIVE_BYTES = 64 << 20  # of records, before compression
DICTIONARY_BYTES = 65_536
DICTIONARY_RECORDS = 400
LEVEL = 3
READ_BYTES = 16_384
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")


class ArchiveError(ValueError):
    """An archive or record that breaks the format."""


def make_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names another page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    uri = "".join(c for c in url or "" if c > " ")  # a header is one line
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": RECORD_ID % page_id, "WARC-Date": date,
        "WARC-Target-URI": uri or "about:blank", "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": RECORD_ID % refers_to}
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in headers.items()), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in data.split(b"\r\n"))
    return {name.decode("utf-8").strip().lower(): value.decode("utf-8").strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict[str, object]:
    """Headers and payload of a record, after checking its version, required headers, lengths and digest."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, _, fields = head.partition(b"\r\n")
    if not gap or version != VERSION:
        raise ArchiveError(f"not a record of {VERSION.decode()}: {record[:40]!r}")
    headers = _headers(fields)
    if missing := [name for name in REQUIRED if name not in headers]:
        raise ArchiveError(f"record without {', '.join(missing)}")
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"{headers['warc-record-id']}: block of {len(rest) - 4} bytes, {length} announced")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    announced = int(_headers(http.partition(b"\r\n")[2]).get("content-length", -1))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    if headers["warc-type"] == "response" and (len(payload) != announced or sha256(payload).hexdigest() != digest):
        raise ArchiveError(f"{headers['warc-record-id']}: payload does not match its length or digest")
    if headers["warc-type"] == "revisit" and "warc-refers-to" not in headers:
        raise ArchiveError(f"{headers['warc-record-id']}: revisit of no record")
    return {"headers": headers, "payload": payload, "payload_bytes": announced, "payload_digest": digest}


def build_archive(records: list[bytes]) -> bytes:
    """The dictionary of the first records in a skippable frame, then a frame for each record."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[:DICTIONARY_RECORDS])
    except zstandard.ZstdError:  # too few or too small to train on
        dictionary = zstandard.ZstdCompressionDict(b"".join(records[:DICTIONARY_RECORDS])[:DICTIONARY_BYTES] or VERSION)
    dictionary.precompute_compress(level=LEVEL)
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True).compress
    raw = dictionary.as_bytes()
    return b"".join([struct.pack("<II", DICTIONARY_MAGIC, len(raw)), raw, *map(compress, records)])


def read_frames(source: io.BufferedIOBase | pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, one per frame, holding one at a time."""
    magic, length = struct.unpack("<II", source.read(8).ljust(8, b"\0"))
    if magic != DICTIONARY_MAGIC:
        raise ArchiveError("archive does not start with a dictionary")
    raw = source.read(length)
    if len(raw) != length:
        raise ArchiveError("archive ends within its dictionary")
    if raw[:4] == zstandard.FRAME_HEADER:  # the dictionary may itself be compressed
        raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
    data = source.read(READ_BYTES)
    while data:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ArchiveError("archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield b"".join(parts)
        data = data or source.read(READ_BYTES)


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 100, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for every page, and return the names of the archives: (archive, records).

    ``folder`` is a URI all executors reach.  Payloads of at least ``least_bytes``
    that occur more than once are stored once; a null html is an empty payload.
    Rows that repeat the smallest id of a payload are responses too.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html")).withColumn("digest", F.sha2("html", 256))
    repeated = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    marked = spread_join(rows, repeated.select(F.col("digest").alias("repeated"), "first_id"), "digest", "repeated", "left")
    marked = marked.select("id", "url", "html", "digest", F.when(F.col("first_id") != F.col("id"), F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = arrow_path(folder)
        records, size = [], 0

        def flush() -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{base}/{name}", compression=None) as out:
                out.write(build_archive(records))
            return pa.RecordBatch.from_pydict({"archive": [name], "records": [len(records)]})

        for batch in batches:
            for id_, url, html, digest, refers_to in zip(*(values(batch, c) for c in ("id", "url", "html", "digest", "refers_to")), strict=True):
                records.append(make_record(id_, url, html.encode("utf-8"), digest, refers_to, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    records, size = [], 0
        if records:
            yield flush()

    store, base = arrow_path(folder)
    store.create_dir(base, recursive=True)
    return stored(marked.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the named archives: page_id, record_type, url, payload, payload_bytes, payload_digest, refers_to.

    A revisit has no payload, but the length and digest of the payload it stands
    for.  A broken archive or record raises ``ArchiveError``.
    """
    page = lambda name: int(name.rpartition(":")[2].rstrip(">")) if name else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = arrow_path(folder)
        for name in (name for batch in batches for name in values(batch, "archive")):
            with store.open_input_stream(f"{base}/{name}", compression=None) as source:
                rows, size = [], 0
                for record in map(parse_record, read_frames(source)):
                    headers = record["headers"]
                    response = headers["warc-type"] == "response"
                    rows.append((
                        page(headers["warc-record-id"]), headers["warc-type"], headers.get("warc-target-uri"),
                        record["payload"] if response and with_payload else None, record["payload_bytes"], record["payload_digest"], page(headers.get("warc-refers-to")),
                    ))
                    size += len(record["payload"]) if with_payload else 64
                    if size > 8 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, "page_id long, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to long")


_FIELDS = pa.schema({
    "page_id": pa.int64(), "record_type": pa.string(), "url": pa.string(), "payload": pa.binary(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64(),
})


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([] for _ in _FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(columns, _FIELDS, strict=True)], schema=_FIELDS)
