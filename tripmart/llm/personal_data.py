"""Personal data in texts: fixed formats, and more by weak supervision.

Emails, IP addresses, payment cards and phone numbers of a fixed format are
always spans.  Further candidates, long digit groups and assigned secrets, are
judged by a classifier that needs no labels: several labelers vote on every
candidate of the corpus (formats by regular expression, gazetteers of
prefixes and key names, and words of the context), expectation-maximisation
estimates how reliable each labeler is, and its posteriors train a logistic
regression on the form of the span and its surroundings.

Votes and forms take few distinct values, so the corpus reduces to a table of
counts, whatever its size.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.logistic import Logistic, fit_logistic
from tripmart.llm.texts import column, values

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "secret")
_ORDER = {kind: i for i, kind in enumerate(KINDS)}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"""(?<=[=:])[ \t]{0,8}["']?([A-Za-z0-9_+/-]{16,})""")
_NOT_DIGIT = re.compile("[^0-9]+")

# Leading digits of payment card issuers, key names of secrets, and words that announce a number or a person's data.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
SECRET_NAMES = ("token", "secret", "password", "passwd", "apikey", "api_key", "api-key", "access_key", "auth")
ANNOUNCING = re.compile(r"(?i)\b(?:call|tel|phone|mobile|fax|card|account|iban|ssn|passport|token|secret|password|key|id)\b")
COUNTING = re.compile(r"(?i)(?:\b(?:isbn|issn|doi|version|page|no|fig)\b\W{0,3}|[$€£#/.,_])$")
CONTEXT_CHARS = 32
EM_STEPS = 60


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Each @ in turn, with the run of local characters before it that no earlier match has taken."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", at + 1)


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """Base spans, and further candidates that overlap none of them, both in order."""
    base = list(_emails(text))
    base += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    groups = []
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 7:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                base.append(("card", *m.span()))
            elif 7 <= len(digits) <= 19:
                groups.append(("number", *m.span()))
    if "+" in text:
        base += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    base.sort(key=lambda s: (s[1], _ORDER[s[0]]))
    groups += [("secret", *m.span(1)) for m in _SECRET.finditer(text)]
    return base, _apart(groups, merged(base))


def merged(spans: list[Span]) -> list[Span]:
    """Overlapping spans as one, with the kind of the first; in order."""
    out: list[Span] = []
    for kind, start, end in sorted(spans, key=lambda s: (s[1], _ORDER[s[0]])):
        if out and start < out[-1][2]:
            out[-1] = (out[-1][0], out[-1][1], max(end, out[-1][2]))
        else:
            out.append((kind, start, end))
    return out


def _apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that overlap neither ``taken`` (disjoint, in order) nor each other; secrets go first."""
    starts, out = [s[1] for s in taken], []
    free = lambda s: not (i := bisect_right(starts, s[2] - 1)) or taken[i - 1][2] <= s[1]
    for span in sorted(filter(free, spans), key=lambda s: (s[1], -_ORDER[s[0]], s[2])):
        if not out or span[1] >= out[-1][2]:
            out.append(span)
    return out


def votes_and_form(text: str, span: Span) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """The labelers' votes on a candidate (1 personal, 0 not, -1 no opinion) and its form."""
    kind, start, end = span
    body, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    digits = sum(c in "0123456789" for c in body)
    secret = kind == "secret"
    mixed = 0 < digits < len(body)
    format_vote = int(mixed and len(set(body)) > 8) if secret else 1 if digits in (9, 10, 11, 15, 16) else 0
    names = before.lower()
    list_vote = int(any(name in names for name in SECRET_NAMES)) if secret else 1 if digits >= 14 and body.startswith(CARD_PREFIXES) else -1
    context_vote = 1 if ANNOUNCING.search(before) else -1
    counting_vote = 0 if COUNTING.search(before) and not secret else -1
    alone = int(text[end : end + 1] in ("", " ", "\n", ".", ",", '"', "'", ";", ")"))
    variety_vote = int(len(set(body)) > 4)
    form = (int(secret), min(len(body), 48) // 4, 8 * digits // len(body), alone, int(mixed), int(context_vote > 0), int(counting_vote == 0))
    return (format_vote, list_vote, context_vote, counting_vote, variety_vote), form


@dataclass(frozen=True)
class SpanModel:
    """Reliability of each labeler, P(vote | personal) over the votes (-1, 0, 1), and the span classifier."""

    share: float
    reliability: np.ndarray  # label x labeler x vote
    classifier: Logistic

    def accepts(self, forms: list[tuple[int, ...]]) -> np.ndarray:
        return self.classifier.predict(np.array(forms, dtype=float)) >= 0.5


def estimate(votes: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns and their counts.

    Labelers are taken as independent given the truth.  It starts from the
    majority, which settles which of the two classes is the personal one.
    Returns the share of personal spans, the reliabilities, and each pattern's posterior.
    """
    posterior = np.clip(((votes == 1).sum(axis=1) + 0.5) / ((votes >= 0).sum(axis=1) + 1.0), 0.05, 0.95)
    share, reliability = 0.5, np.zeros((2, votes.shape[1], 3))
    for _ in range(EM_STEPS):
        for label, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            for vote in (-1, 0, 1):
                reliability[label, :, vote + 1] = weight @ (votes == vote) + 0.5
            reliability[label] /= reliability[label].sum(axis=1, keepdims=True)
        share = (counts @ posterior + 1) / (counts.sum() + 2)
        each = np.log(reliability[:, np.arange(votes.shape[1]), votes + 1]).sum(axis=2)
        posterior = 1 / (1 + np.exp(np.clip(each[0] + np.log(1 - share) - each[1] - np.log(share), -50, 50)))
    return float(share), reliability, posterior


def fit_spans(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Let the labelers vote on every candidate of all texts, and train the classifier.

    Each task counts its vote patterns; their number is bounded by the labelers
    and forms, not by the corpus.  Without candidates, nothing is ever accepted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in values(batch, "text"):
                if text:
                    seen.update(votes_and_form(text, span) for span in scan(text)[1])
        if seen:
            votes, forms = zip(*seen, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int32())), pa.array(forms, pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())], ["votes", "form", "n"])

    table = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "votes array<int>, form array<int>, n long")
    rows = table.groupBy("votes", "form").agg(F.sum("n").alias("n")).orderBy("votes", "form").collect()
    if not rows:
        never = Logistic(np.zeros(7), np.ones(7), np.zeros(7), -10.0)
        return SpanModel(0.0, np.full((2, 5, 3), 1 / 3), never)
    votes, forms = np.array([r["votes"] for r in rows]), np.array([r["form"] for r in rows], dtype=float)
    counts = np.array([r["n"] for r in rows], dtype=float)
    share, reliability, posterior = estimate(votes, counts)
    return SpanModel(share, reliability, fit_logistic(forms, posterior, counts, ridge=1e-4))


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Base spans, and base and accepted spans together, both in order."""
    base, more = scan(text)
    if more:
        accepted = model.accepts([votes_and_form(text, span)[1] for span in more])
        more = [span for span, yes in zip(more, accepted, strict=True) if yes]
    return base, sorted(base + more, key=lambda s: (s[1], _ORDER[s[0]]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def masked_text(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind, as in <EMAIL>."""
    out, done = [], 0
    for kind, start, end in merged(spans):
        out += [text[done:start], f"<{kind.upper()}>"]
        done = end
    return "".join([*out, text[done:]])


def find_spans(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, a count per base kind, base_spans and spans (kind:start:end, comma-joined).

    Positions count characters of the whole text, ends are exclusive.  A null text has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text or "", shared.value) for text in values(batch, "text")]
            counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in BASE_KINDS]
            texts = [pa.array([written(spans[i]) for spans in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([column(batch, "id"), *counts, *texts], ["id", *(f"n_{k}" for k in BASE_KINDS), "base_spans", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, " + ", ".join(f"n_{kind} long" for kind in BASE_KINDS) + ", base_spans string, spans string"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def mask_spans(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the spans of its texts masked; all other columns stay, null texts too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [(text := value.as_py()) and masked_text(text, all_spans(text, shared.value)[1]) for value in batch.column(at)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
