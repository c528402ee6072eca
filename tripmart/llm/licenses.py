"""License notices in documents, found by an exact set-similarity join.

Besides short phrases that name a license, documents quote its notice, often with
small changes.  A document is cut into overlapping blocks of words, and each block
is joined with the notices of which it holds at least a given share of the words.

Words are ordered from the rarest in the corpus on.  A block that holds enough of a
notice must hold one of the notice's few rarest words, among its own rarest ones, so
the join meets on those words only.  How many words follow on both sides then bounds
what a pair can share, and what remains is compared in full.  Everything is made of
built-in column functions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import stored

# Phrases that name a license, and the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Labels and the public notices by which licenses ask to be quoted.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "licensed CC BY-NC"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

CONTAINED = 0.8
BLOCK_WORDS = 64  # a block starts every half block, so that a notice of up to half a block lies whole in one

_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"


def words(text: Column) -> Column:
    """The words of a text, ASCII letters in lower case; none for a null text.

    The Kelvin sign is the only other character that would turn into an ASCII letter.
    """
    low = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("é")))
    return F.regexp_extract_all(low, F.lit(_WORD), F.lit(1))


def _plain_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _strings(items: list[str]) -> Column:
    return F.array(*map(F.lit, items)).cast("array<string>")


def _places_of(held: Column, phrase: str, label: str) -> Column:
    parts = phrase.split()

    def start(word: Column, at: Column) -> Column:
        rest = [F.coalesce(F.get(held, at + i) == part, F.lit(False)) for i, part in enumerate(parts[1:], 1)]
        return F.when(reduce(and_, rest, word == parts[0]), F.struct(at.cast("long").alias("start"), F.lit(label).alias("label")))

    nothing = F.array().cast("array<struct<start: bigint, label: string>>")
    return F.when(F.array_contains(held, parts[-1]), F.filter(F.transform(held, start), F.isnotnull)).otherwise(nothing)


def phrase_places(held: Column, phrases: dict[str, str]) -> Column:
    """Where phrases stand in an array of words, as an array of (start, label)."""
    return F.concat(*[_places_of(held, phrase, label) for phrase, label in phrases.items()])


def _notice_index(docs: DataFrame, notices: list[tuple[str, str]], contained: float, text_col: str) -> tuple[list[str], list[tuple]]:
    """All notice words from the rarest in the corpus on, and each notice's rarest words with what a block must share.

    At least one of its first ``size - least + 1`` words is in every block that holds ``least`` of them.
    """
    sets = [(label, set(_plain_words(notice))) for label, notice in notices]
    vocabulary = sorted(set().union(*(held for _, held in sets)))
    holders = docs.select(F.explode(F.array_intersect(words(F.col(text_col)), _strings(vocabulary))).alias("word")).groupBy("word").count()
    count = {row["word"]: row["count"] for row in holders.collect()}  # one row per notice word at most
    ordered = sorted(vocabulary, key=lambda word: (count.get(word, 0), word))
    rows = []
    for number, (label, held) in enumerate(sets):
        notice, least = [word for word in ordered if word in held], math.ceil(contained * len(held) - 1e-9)
        rows += [(notice[at], number, label, at, least, notice) for at in range(len(notice) - least + 1)]
    return ordered, rows


def _candidate_blocks(held: Column, rare: list[str], ordered: list[str], block_words: int) -> Column:
    """The blocks around rare words, each as its notice words from the rarest on."""
    half = block_words // 2
    places = F.filter(F.transform(held, lambda word, at: F.when(word.isin(rare), F.floor(at / half))), F.isnotnull)
    starts = F.filter(F.array_distinct(F.concat(places, F.transform(places, lambda at: at - 1))), lambda at: at >= 0)
    blocks = F.transform(starts, lambda at: F.array_intersect(_strings(ordered), F.slice(held, (at * half + 1).cast("int"), block_words)))
    return F.when(F.arrays_overlap(held, _strings(rare)), blocks)


def notice_matches(blocks: DataFrame, index: DataFrame) -> DataFrame:
    """The notices that each block holds: row, number, label and the share of the notice's words.

    ``blocks`` has row and block (its notice words in the common order); ``index``
    has one row per rare word of each notice.
    """
    size = F.size("block")
    tokens = blocks.where(size > 0).select("row", "block", F.posexplode("block").alias("place", "word"))
    # From the first shared word on, both sides must still have enough words to share.
    left = F.least(F.size("notice") - F.col("at"), size - F.col("place"))
    met = tokens.join(F.broadcast(index), "word").where((size >= F.col("least")) & (left >= F.col("least")))
    shared = F.size(F.array_intersect("block", "notice"))
    return met.where(shared >= F.col("least")).select("row", "number", "label", (shared / F.size("notice")).alias("share"))


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    contained: float = CONTAINED,
    block_words: int = BLOCK_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The licenses that each document names or quotes; one row per row of ``docs``.

    Returns the id, n_words, n_base (places of phrases), first_word and last_word
    (smallest and largest start of a phrase, from word 0; else null), base_labels
    (of phrases), labels (also of notices held to at least the share ``contained``),
    both distinct, sorted and joined by commas, and score: 1 with a phrase, else the
    largest share of a notice, else 0.  A null text has no words.  Rows with an equal
    id are documents of their own.  A notice may have up to half of ``block_words`` words.
    """
    if any(len(_plain_words(notice)) > block_words // 2 for _, notice in notices):
        raise ValueError("a notice is longer than half a block")
    ordered, rows = _notice_index(docs, notices, contained, text_col)
    index = docs.sparkSession.createDataFrame(rows, "word string, number int, label string, at int, least int, notice array<string>")
    rare = sorted({row[0] for row in rows})
    read = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("held"))
    read = read.select(
        "id", F.size("held").cast("long").alias("n_words"), phrase_places(F.col("held"), phrases).alias("places"),
        _candidate_blocks(F.col("held"), rare, ordered, block_words).alias("blocks"),
    )
    read = stored(read.withColumn("row", F.monotonically_increasing_id()), "license-blocks")
    matches = notice_matches(read.select("row", F.explode("blocks").alias("block")), index)
    quoted = matches.groupBy("row").agg(F.collect_set("label").alias("quoted"), F.max("share").alias("share"))
    starts, named = F.col("places.start"), F.array_distinct("places.label")
    labels = F.array_union(named, F.coalesce("quoted", F.array().cast("array<string>")))
    return read.join(quoted, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
