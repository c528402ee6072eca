"""License scans against a plain comparison of all blocks with all notices.  All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from tests.test_plan_shapes import _formatted_plan
from tripmart.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, labels string, row long, blocks int"


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text: str | None, contained: float, block: int) -> tuple:
    held = plain_words(text)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(held)) if held[i : i + len(phrase.split())] == phrase.split()]
    shares = {}
    for label, notice in licenses.NOTICES:
        want = set(plain_words(notice))
        for start in range(0, len(held), block // 2):
            share = len(want & set(held[start : start + block])) / len(want)
            if share >= contained:
                shares[label] = max(share, shares.get(label, 0))
    starts, named = [i for i, _ in places], {label for _, label in places}
    score = 1.0 if places else max(shares.values(), default=0.0)
    return len(held), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(named)), ",".join(sorted(named | set(shares))), score


def changed(rng, text: str, filler: list[str]) -> str:
    """The text with some words replaced, within other words."""
    own = [word if rng.random() > 0.12 else str(rng.choice(filler)) for word in text.split()]
    return " ".join([*rng.choice(filler, rng.integers(0, 90)), *own, *rng.choice(filler, rng.integers(0, 90))])


def test_scan_equals_comparison_of_all_blocks(spark):
    rng = np.random.default_rng(4)
    filler = [*"the of and under terms license software permission form public version apache été K".split(), *(f"w{i}" for i in range(40))]
    texts = [changed(rng, notice, filler) for _, notice in licenses.NOTICES for _ in range(25)]
    texts += [
        None, "", " .-! ", "MIT License", "mit\nlicense, MIT-LICENSE", "the mit licenses", "General Public", "GNU General Public License general public license",
        "linKense apache license", "Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", "word " * 40_000 + "Apache License", *(["Released under the MIT License."] * 30),
    ]
    rows = [(i % 230, text, "x", 1, 2) for i, text in enumerate(texts)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    want = Counter((i % 230, *plain_scan(text, licenses.CONTAINED, licenses.BLOCK_WORDS)) for i, text in enumerate(texts))
    assert Counter(map(tuple, found)) == want
    assert sum(r["n_base"] == 0 and r["labels"] != "" for r in found) > 50
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_matching_uses_built_in_functions_only(spark):
    blocks = spark.createDataFrame([(1, ["gnu", "license"])], "row long, block array<string>")
    index = spark.createDataFrame([("gnu", 0, "gpl", 0, 2, ["gnu", "license"])], "word string, number int, label string, at int, least int, notice array<string>")
    matches = licenses.notice_matches(blocks, index)
    assert [tuple(r) for r in matches.collect()] == [(1, 0, "gpl", 1.0)]
    assert not re.search("Python|Arrow|Pandas", _formatted_plan(matches).split("(1)")[0])
