"""Toxic language: misspelled lexicon terms, read in their context.

The lexicon holds stems and the strength of each.  It is learned from labelled
texts, as the word beginnings that are far more frequent in toxic ones, and
may be extended by given terms.  All stems form one trie.  Intersecting it
with the Levenshtein automaton of distance 1 gives one deterministic automaton
that reads a word once and tells whether it starts with a stem, is a stem with one
edit (counted in UTF-8 bytes), or starts with such a one.  Each of these ways has a
strength of its own, so ordinary words that resemble a stem do not count.  Every word of a slice of texts runs
through that automaton side by side.

A match counts by its context: inside quotation marks or shortly after a verb
of reporting it is a quotation, otherwise abuse.  A logistic regression
turns the evidence of both kinds into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.logistic import Logistic, fit_logistic
from tripmart.llm.texts import column, lower_bytes, text_slices, word_bounds

SHORTEST_STEM = 4
LONGEST_STEM = 12
MAX_STEMS = 400
LEAST_RATIO = 8.0
LEAST_SHARE = 0.02
CONTEXT_WORDS = 6
GIVEN_STRENGTH = 3.0

# How a word holds a stem.
AS_WRITTEN, EDITED, EDITED_START = range(3)

# Verbs that introduce somebody else's words.
REPORTING_VERBS = (
    "said says wrote writes called calls quoted replied reported claimed "
    "sagte sagt schrieb nannte dit disait appela dijo dice llamó"
).split()

# Bytes of quotation marks: " ' and the last byte of « » “ ” „ ‘ ’.
_QUOTES = np.zeros(256, dtype=bool)
_QUOTES[[ord('"'), ord("'"), 0xAB, 0xBB, 0x9C, 0x9D, 0x9E, 0x98, 0x99]] = True


@dataclass(frozen=True)
class Automaton:
    """Transitions over byte classes; for each state the stem it has read whole, and the stem it is one edit from."""

    classes: np.ndarray
    steps: np.ndarray
    stem: np.ndarray
    near: np.ndarray

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every word, the number of its stem or -1, and how it holds the stem: ``AS_WRITTEN``, ``EDITED`` or ``EDITED_START``."""
        found, edited = np.full(len(starts), -1), np.zeros(len(starts), dtype=np.int64)
        lanes, state, at = np.arange(len(starts)), np.ones(len(starts), dtype=np.int64), starts.copy()
        while len(lanes):
            done = at >= ends[lanes]
            if done.any():
                near, ended = self.near[state[done]], lanes[done]
                found[ended[near >= 0]], edited[ended[near >= 0]] = near[near >= 0], EDITED
                lanes, state, at = lanes[~done], state[~done], at[~done]
            state = self.steps[state, self.classes[data[at]]]
            stem = self.stem[state]
            whole, near = stem >= 0, self.near[state]
            found[lanes[near >= 0]], edited[lanes[near >= 0]] = near[near >= 0], EDITED_START
            found[lanes[whole]], edited[lanes[whole]] = stem[whole], AS_WRITTEN
            alive = (state > 0) & ~whole
            lanes, state, at = lanes[alive], state[alive], at[alive] + 1
        return found, edited


def build_automaton(stems: Sequence[bytes]) -> Automaton:
    """The trie of ``stems`` intersected with the Levenshtein automaton of distance 1.

    A state is a set of (trie node, edits so far); state 0 is dead, 1 the start.
    """
    children: list[dict[int, int]] = [{}]
    terminal: dict[int, int] = {}
    for number, stem in enumerate(stems):
        node = 0
        for byte in stem:
            if byte not in children[node]:
                children.append({})
                children[node][byte] = len(children) - 1
            node = children[node][byte]
        terminal.setdefault(node, number)

    letters = sorted({byte for stem in stems for byte in stem})
    classes = np.zeros(256, dtype=np.int64)
    classes[letters] = np.arange(1, len(letters) + 1)

    def close(pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        skipped = {(child, 1) for node, edits in pairs if not edits for child in children[node].values()}
        exact = {node for node, edits in pairs if not edits}
        return frozenset((node, edits) for node, edits in pairs | skipped if not edits or node not in exact)

    def step(pairs: frozenset[tuple[int, int]], byte: int) -> frozenset[tuple[int, int]]:
        after = {(children[node][byte], edits) for node, edits in pairs if byte in children[node]}
        for node, edits in pairs:
            if not edits:
                after |= {(node, 1)} | {(child, 1) for child in children[node].values()}
        return close(after)

    start = close({(0, 0)})
    numbers, queue, rows = {frozenset(): 0, start: 1}, [start], [[0] * (len(letters) + 1)]
    for pairs in queue:
        row = []
        for byte in [-1, *letters]:
            after = step(pairs, byte)
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            row.append(numbers[after])
        rows.append(row)
    stem, near = np.full(len(numbers), -1), np.full(len(numbers), -1)
    for pairs, number in numbers.items():
        stem[number] = min((terminal[n] for n, edits in pairs if not edits and n in terminal), default=-1)
        near[number] = min((terminal[n] for n, edits in pairs if edits and n in terminal), default=-1)
    return Automaton(classes, np.array(rows), stem, near)


@dataclass(frozen=True)
class ToxicityModel:
    stems: tuple[bytes, ...]
    automaton: Automaton
    reporting: Automaton
    strength: np.ndarray  # by how a word holds a stem, and by stem
    calibration: Logistic


def matches(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """All lexicon matches of a slice: row, start, end, stem, edited, quoted; and the words of each row."""
    starts, ends = word_bounds(data, offsets)
    low = lower_bytes(data)
    row_of = np.searchsorted(offsets, starts, side="right") - 1
    stem, edited = model.automaton.match(low, starts, ends)
    hit = np.flatnonzero(stem >= 0)
    marks = np.concatenate([[0], np.cumsum(_QUOTES[data] & ~_apostrophes(data))])
    first_word = np.searchsorted(row_of, np.arange(len(offsets) - 1))
    words = np.diff(np.append(first_word, len(starts)))
    begin = np.maximum(hit - CONTEXT_WORDS, first_word[row_of[hit]])
    end = np.minimum(hit + CONTEXT_WORDS, first_word[row_of[hit]] + words[row_of[hit]] - 1)
    # Quoted: a mark in the window on either side.
    quoted = (marks[starts[hit]] > marks[starts[begin]]) & (marks[ends[end]] > marks[ends[hit]])
    touching = (marks[starts[hit]] > marks[np.maximum(starts[hit] - 1, 0)]) & (marks[np.minimum(ends[hit] + 1, len(data))] > marks[ends[hit]])
    around = np.unique(np.concatenate([hit - k for k in range(1, CONTEXT_WORDS + 1)])) if len(hit) else hit
    around = around[around >= 0]
    told = np.zeros(len(starts) + 1, dtype=np.int64)
    verb, inexact = model.reporting.match(low, starts[around], ends[around])
    told[around + 1] = (verb >= 0) & (inexact == AS_WRITTEN)
    told = np.cumsum(told)
    return {
        "row": row_of[hit], "start": starts[hit], "end": ends[hit], "stem": stem[hit], "edited": edited[hit],
        "quoted": quoted | touching | (told[hit] > told[begin]), "words": words,
    }


def _apostrophes(data: np.ndarray) -> np.ndarray:
    """Single quotes between two letters, as in don't."""
    inner = np.zeros(len(data), dtype=bool)
    if len(data) > 2:
        letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
        inner[1:-1] = (data[1:-1] == ord("'")) & letter[:-2] & letter[2:]
    return inner


def evidence(model: ToxicityModel, found: dict[str, np.ndarray]) -> np.ndarray:
    """Features of every row: abuse and quotation, each as a sum and as a share of the words."""
    weight = model.strength[found["edited"], found["stem"]]
    words = found["words"]
    sums = [np.bincount(found["row"][kind], weight[kind], minlength=len(words)) for kind in (~found["quoted"], found["quoted"])]
    return np.column_stack([f for total in sums for f in (np.log1p(total), np.log1p(1000 * total / (words + 20)))])


def learn_stems(texts: Sequence[str], labels: np.ndarray) -> dict[bytes, float]:
    """Word beginnings far more frequent in toxic than in other texts, with their log ratio.

    A stem must occur in ``LEAST_SHARE`` of the toxic texts, and in three at least.  Each is
    grown until a longer one would lose occurrences; a stem that only repeats a chosen shorter one is left out.
    """
    counts, totals, spread = (Counter(), Counter()), [1, 1], (Counter(), Counter())
    for text, label in zip(texts, labels, strict=True):
        data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
        low = lower_bytes(data).tobytes()
        seen = Counter(low[a:b] for a, b in zip(*word_bounds(data, np.array([0, len(data)])), strict=True))
        stems = Counter()
        for word, n in seen.items():
            for size in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
                stems[word[:size]] += n
        counts[int(label)].update(stems)
        totals[int(label)] += sum(seen.values())
        spread[int(label)].update(stems.keys())
    least = max(3.0, LEAST_SHARE * labels.sum())
    toxic, clean = counts[1], counts[0]
    ratio = lambda stem: (toxic[stem] + 0.5) / totals[1] / ((clean[stem] + 0.5) / totals[0])
    # A few long texts can repeat a common part of words, so the texts that hold a stem count too.
    held = lambda stem: (spread[1][stem] + 0.5) / (labels.sum() + 1) / ((spread[0][stem] + 0.5) / (len(labels) - labels.sum() + 1))
    longer = Counter()
    for stem, n in toxic.items():
        longer[stem[:-1]] = max(longer[stem[:-1]], n)
    strong = [s for s, n in spread[1].items() if n >= least and longer[s] < 0.95 * toxic[s] and min(ratio(s), held(s)) >= LEAST_RATIO]
    chosen: dict[bytes, float] = {}
    for stem in sorted(strong, key=lambda s: (-spread[1][s] * np.log(ratio(s)), s)):
        if len(chosen) < MAX_STEMS and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen[stem] = float(np.log(ratio(stem)))
    return chosen


_UNCALIBRATED = fit_logistic(np.zeros((0, 4)), np.zeros(0))


def build_lexicon(texts: Sequence[str], labels: np.ndarray, given_terms: Sequence[str]) -> ToxicityModel:
    """Stems, their automaton and strengths from labelled texts; not yet calibrated."""
    lexicon = {term.lower().encode("utf-8"): GIVEN_STRENGTH for term in given_terms} | learn_stems(texts, labels)
    stems = tuple(sorted(lexicon))
    strength = np.array([lexicon[s] for s in stems] + [0.0])
    automaton, reporting = build_automaton(stems), build_automaton([verb.encode("utf-8") for verb in REPORTING_VERBS])
    model = ToxicityModel(stems, automaton, reporting, np.stack([strength] * 3), _UNCALIBRATED)

    near, words, y = np.full((2, 3, len(strength)), 0.5), np.ones(2), labels.astype(int)
    for row, data, offsets in text_slices(pa.array(texts, pa.string())):
        found = matches(model, data, offsets)
        np.add.at(near, (y[row + found["row"]], found["edited"], found["stem"]), 1)
        words += np.bincount(y[row : row + len(offsets) - 1], found["words"], minlength=2)
    learned = np.clip(np.log(near[1] / words[1] / (near[0] / words[0])) - 1, 0, strength)
    return replace(model, strength=np.vstack([strength[None], learned[[EDITED, EDITED_START]]]))


def fit_toxicity(sample: pd.DataFrame, given_terms: Sequence[str] = ()) -> ToxicityModel:
    """Fit on labelled texts (columns text and label, 1 for toxic); ``given_terms`` extend the lexicon.

    The lexicon comes from all rows.  For the calibration, each half of the
    rows is read with the lexicon of the other half, as new texts will be.
    """
    texts, labels = np.array(sample["text"], dtype=object), sample["label"].to_numpy(dtype=float)
    half, features, targets = np.arange(len(texts)) % 2 == 0, [np.zeros((0, 4))], []
    for build in (half, ~half):
        model = build_lexicon(list(texts[build]), labels[build], given_terms)
        features += [evidence(model, matches(model, data, offsets)) for _, data, offsets in text_slices(pa.array(texts[~build], pa.string()))]
        targets.append(labels[~build])
    calibration = fit_logistic(np.vstack(features), np.concatenate(targets), ridge=1e-3)
    return replace(build_lexicon(list(texts), labels, given_terms), calibration=calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, score, n_abuse and n_quoted (lexicon matches of either kind).

    Null and empty texts have no match and get the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            chance, counts = np.zeros(len(batch)), np.zeros((2, len(batch)), dtype=np.int64)
            for row, data, offsets in text_slices(column(batch, "text")):
                rows = slice(row, row + len(offsets) - 1)
                found = matches(model, data, offsets)
                chance[rows] = model.calibration.predict(evidence(model, found))
                for kind in (0, 1):
                    counts[kind, rows] = np.bincount(found["row"][found["quoted"] == bool(kind)], minlength=len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [column(batch, "id"), pa.array(chance), pa.array(counts[0]), pa.array(counts[1])], ["id", "score", "n_abuse", "n_quoted"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {id_type}, score double, n_abuse long, n_quoted long").withColumnRenamed("id", id_col)
