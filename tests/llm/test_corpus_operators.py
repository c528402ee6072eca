"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import io
import re
import zlib
from collections import Counter
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import components, jobs, language_id, mixing, packing, personal_data, pivot_index, quality, simhash, top_k, toxicity, warc
from tripmart.llm.components import connected_components
from tripmart.settings import new_work_dir
from tripmart.sources.storage import qualify

DOCS = "doc_id long, text string, id string, score double"  # extra columns clash with the operators' own names
ODD = [(1, None, "x", 0.0), (2, "", "x", 0.0), (3, " \n ", None, None), (4, "word " * 30_000, "x", 1.0), (4, "word " * 30_000, "x", 1.0)]


def close_groups(values: list[int], distance: int) -> list[int]:
    """For each 64-bit value, the first index it hangs together with, comparing all pairs."""
    first = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            first[i] = min(first[j] for j, b in enumerate(values) if (a ^ b).bit_count() <= distance)
    return first


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    links = spark.createDataFrame(chain + [(100, i) for i in range(101, 160)] + [(7, 7), (2, 1), (160, 159)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links.union(links)).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 161)}
    assert connected_components(links.limit(0)).count() == 0


def test_components_around_a_hub(spark, monkeypatch):
    monkeypatch.setattr(components, "HUB_SHARE", 10)  # so that the hub's links are joined apart
    links = [(0, i) for i in range(1, 300)] + [(i, i + 1000) for i in range(1, 300, 3)] + [(5000, 5001)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 5000 if n >= 5000 else 0 for link in links for n in link}


def test_fingerprint_equals_its_definition():
    for text in ("", "one", "One two", "a b c a b c a b", "Ünï cödé wörds Here\tand\x0bthere"):
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == want


@pytest.mark.parametrize("bucket_size", [1, 8_192])
def test_fingerprint_links_connect_all_close_pairs(spark, bucket_size):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 12).tolist()
    values = sorted({b ^ sum(1 << int(i) for i in rng.choice(62, n, replace=False)) for b in base for n in (0, 1, 2, 3, 4, 5)})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "bits long"), 3, bucket_size)
    groups = {r["node"]: r["component"] for r in connected_components(links).collect()}
    found = [groups.get(v, v) for v in values]
    assert found == [values[i] for i in close_groups(values, 3)]


def test_simhash_components_of_odd_rows(spark):
    rows = simhash.simhash_components(spark.createDataFrame(ODD, DOCS), 3, 3).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(1, 1), (2, 1), (3, 1), (4, 4), (4, 4)]
    assert simhash.simhash_components(spark.createDataFrame([], DOCS), 3, 3).count() == 0


def unit_rows(rng, count, dims=16):
    x = rng.normal(size=(count, dims))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_near_vectors_reach_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "LIST_BLOCK", 32)  # so that lists are split
    rng = np.random.default_rng(5)
    base, side = unit_rows(rng, 150, 64), unit_rows(rng, 150, 64)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    hot = base[:1] + 0.01 * rng.normal(size=(80, 64))
    vectors = np.vstack([base, 0.93 * base + np.sqrt(1 - 0.93**2) * side, hot, base[:3], base[:1]])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    odd = [(1000, None), (1001, [0.0] * 64), (1002, [float("nan")] * 64), (1003, []), (1004, [None] * 64)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in pivot_index.near_vectors(df, 0.9).collect()}
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.9 * (near.sum() - len(near))
    assert all(found[i]["component_id"] == i and found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)
    assert pivot_index.near_vectors(df.limit(0), 0.9).count() == 0


def test_leaning_vectors_are_found_with_few_comparisons():
    # Vectors that all lean one way (mean cosine 0.8), half of them with a near one.
    rng = np.random.default_rng(6)
    lean = np.eye(64)[0] * 2.0
    base = lean + unit_rows(rng, 6_000, 64)
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = unit_rows(rng, 3_000, 64)
    aside -= (aside * base[:3_000]).sum(axis=1, keepdims=True) * base[:3_000]
    near = 0.93 * base[:3_000] + np.sqrt(1 - 0.93**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    assert (base[:500] @ base[500:1000].T).mean() > 0.78
    sample = np.vstack([base, near])[rng.choice(9_000, 400, replace=False)]
    pivots = pivot_index.fit_pivots(sample, 0.9, 1)
    assert len(pivots.points) > 300
    one, other = pivots.nearest(base), pivots.nearest(near)
    shared = (one[:3_000, :, None] == other[:, None, :]).any(axis=2).sum(axis=1)
    assert (shared >= pivots.least_shared).mean() >= 0.95
    among_all = (one[:300, None, :, None] == one[None, 3_000:3_300, None, :]).any(axis=3).sum(axis=2)
    assert (among_all >= pivots.least_shared).mean() < 0.25


def test_vectors_meet_in_the_list_of_their_first_shared_pivot():
    one, other = np.array([[1, 4, 7], [2, 4, 9]]), np.array([[1, 4, 8], [4, 7, 9], [3, 4, 6]])  # all stand in list 4
    assert pivot_index.sharing_pairs(one, other, 4, 2).tolist() == [[False, True, False], [False, True, False]]
    assert pivot_index.sharing_pairs(one[:1], other[:1], 1, 2).tolist() == [[True]]


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 60), st.integers(1, 5), st.integers(0, 10_000), st.sampled_from([2, 60, 2**40]))
def test_threshold_algorithm_is_exact(count, k, seed, largest):
    rng = np.random.default_rng(seed)
    vectors, ids = rng.integers(-largest, largest, (count, 4)), rng.permutation(count)
    if largest == 2**40:  # beyond exact doubles: only signs and small factors, so that products fit 64 bits
        vectors[:, 1:] = 0
        vectors[:, 0] >>= 10
    row, found, score = top_k.threshold_top_k(ids[:7], vectors[:7], ids, vectors, k)
    for i in range(min(7, count)):
        products = [(-int(sum(int(a) * int(b) for a, b in zip(vectors[i], v, strict=True))), int(n)) for n, v in zip(ids, vectors, strict=True) if n != ids[i]]
        assert [(-int(s), int(n)) for s, n in zip(score[row == i], found[row == i], strict=True)] == sorted(products)[:k]


def test_top_k_leaves_out_broken_vectors(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (3, None), (4, [None, 1]), (5, [1, 1, 1])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k.top_k_products(df, df, 3).orderBy("query_id").collect()] == [(1, 1, 2, 11), (2, 1, 1, 11)]


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15),
}


@settings(max_examples=300, deadline=None)
@given(st.text("a14 0.@-+()_é%2b", max_size=60))
def test_base_spans_equal_plain_expressions(text):
    want = [(k, *m.span()) for k, (rule, holds) in BASE_RULES.items() for m in re.finditer(rule, text) if holds(m[0], re.sub("[^0-9]", "", m[0]))]
    assert personal_data.scan(text)[0] == sorted(want, key=lambda s: (s[1], list(BASE_RULES).index(s[0])))


def test_personal_data_is_masked_and_secrets_are_learned(spark):
    # Invented people and keys.
    texts = [f'token = "a{i:03d}b7c9d2e4f6081a3c5" mail jo{i}@mail.example.com or +1 (202) 555-01{i:02d}' for i in range(40)] + [f"invoice no. {i:08d} paid" for i in range(40)]
    df = spark.createDataFrame([(i, t, "x", 0.0) for i, t in enumerate(texts)] + ODD, DOCS)
    model = personal_data.fit_spans(df)
    found = {r["doc_id"]: r for r in personal_data.find_spans(df, model).where("doc_id > 4").collect()}
    assert found[7]["n_email"] == found[7]["n_phone"] == 1 and "secret:" in found[7]["spans"] and found[50]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_spans(df, model).where("doc_id > 4 or text is null").collect()}
    assert masked[7] == 'token = "<SECRET>" mail <EMAIL> or <PHONE>' and masked[50] == texts[50] and masked[1] is None
    nothing = personal_data.fit_spans(df.limit(0))
    assert personal_data.find_spans(spark.createDataFrame(ODD, DOCS), nothing).where("spans <> ''").count() == 0


@lru_cache(maxsize=1)
def loaded_tokenizer() -> tuple[str, Tokenizer]:
    definition = jobs.tokenizer_json()
    return definition, Tokenizer.from_str(definition)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["Don't", "word.", "ΣΑΣ", "é", "é", "3½", "<|endoftext|>", "a b", "x\x1cy", "...", "İ", "ok,", "!.", "\n", "I'll"]) | st.text(max_size=6), max_size=12))
def test_word_store_gives_the_tokenizers_ids(words):
    definition, tokenizer = loaded_tokenizer()
    text = " ".join(words).encode("utf-8", "ignore")
    found = packing.word_encoder(definition)(text)
    assert np.frombuffer(found, "<u4").tolist() == tokenizer.encode(text.decode("utf-8"), add_special_tokens=False).ids


def test_full_word_store_keeps_the_words_met_first(monkeypatch):
    known = {word: b"" for word in "the of and quiet harbour".split()}
    packing.drop_latest(known, 3)
    assert list(known) == ["the", "of", "and"]
    monkeypatch.setattr(packing, "CACHED_WORDS", 5)
    monkeypatch.setattr(packing, "LASTING_WORDS", 2)
    definition, tokenizer = loaded_tokenizer()
    encode = packing.word_encoder.__wrapped__(definition)
    for text in [f"the boat of harbour{i}, and quay{i}." for i in range(20)]:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark):
    definition, tokenizer = loaded_tokenizer()
    texts = [None, "", *("some more words here " * n for n in (1, 3, 5, 8, 40, 700))]
    df = spark.createDataFrame([(i, t, "x", 0.0) for i, t in enumerate(texts)], DOCS)
    rows = packing.pack_documents(df, definition, 64).toPandas()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.start.tolist() == list(range(0, len(ids), 64)) and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(np.array(ids[s : s + 64], "<u4").tobytes()) for s in own.start]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence.offset + sequence.length
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends.max() <= 64
    assert rows.sequence_id.nunique() <= rows.length.sum() / 64 + 2
    assert packing.pack_documents(df.limit(0), definition, 64).count() == 0


def test_shortage_goes_to_siblings_before_ancestors():
    supply = {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "z"): 1000.0}
    assert mixing.leaf_budgets(200, supply, {}) == {("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 100}
    assert mixing.leaf_budgets(200, supply | {("a", "y"): 30.0}, {}) == {("a", "x"): 10, ("a", "y"): 30, ("b", "z"): 160}
    assert mixing.leaf_budgets(200, supply, {("b",): 0.0}) == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 0}


def test_mix_takes_exact_prefixes_of_epochs(spark):
    rows = [(i, "s1" if i % 3 else None, 1 + i % 7) for i in range(600)] + [(900, "s1", 0), (901, "s2", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    total = sum(n or 0 for *_, n in rows)
    taken = mixing.mix_sources(df, ["source"], "tokens", 0.9, {("unknown",): 2.0}, max_epochs=2).toPandas()
    sums = taken.groupby("source").taken_tokens.sum()
    assert abs(sums.sum() - 0.9 * total) <= 2 and abs(sums["unknown"] - 2 * sums["s1"]) <= 3
    assert (taken.taken_tokens < taken.tokens).groupby(taken.source).sum().max() <= 1
    assert not taken.duplicated(["doc_id", "epoch"]).any()
    assert mixing.mix_sources(df.limit(0), ["source"], "tokens", 0.9, {}).count() == 0


def test_archives_round_trip(spark):
    page = "<p>" + "long enough to be stored once " * 8
    rows = [(1, "http://a", page), (2, "http://b\r\nX: y", page), (3, None, page), (4, "u", None), (5, "u", ""), (6, "u", "é" * 9), (7, "u", "é" * 9)]
    folder = qualify(spark, new_work_dir(spark, "archives"))
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, "2026-01-01T00:00:00Z")
    found = {r["page_id"]: r for r in warc.read_archives(archives, folder).collect()}
    assert [found[i]["refers_to"] for i in range(1, 8)] == [None, 1, 1, None, None, None, None]
    assert all(found[i]["payload_bytes"] == len((html or "").encode()) for i, _, html in rows)
    assert all(bytes(found[i]["payload"]).decode() == (html or "") for i, _, html in rows if i not in (2, 3))


def test_broken_archives_are_refused():
    record = warc.make_record(1, "u", b"payload", sha256(b"payload").hexdigest(), None, "2026-01-01T00:00:00Z")
    archive = warc.build_archive([record, record])
    assert list(warc.read_frames(io.BytesIO(archive))) == [record, record]
    for broken in (archive[:-3], archive[8:], b""):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_frames(io.BytesIO(broken)))
    for broken in (record.replace(b"payload", b"Payload"), record[:-5], record.replace(b"WARC/1.1", b"WARC/9"), record.replace(b"WARC-Date", b"X-Date")):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(broken)


def test_automaton_accepts_stems_and_one_edit():
    stems = [b"idiot", b"scum", b"clown"]
    automaton = toxicity.build_automaton(stems)
    words = [b"idiot", b"idiots", b"idi0t", b"idot", b"iidiot", b"idt", b"scun", b"clwn", b"clowning", b"clo", b"zzzz", b"i"]
    ends = np.cumsum([len(w) for w in words])
    found, edited = automaton.match(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert found.tolist() == [0, 0, 0, 0, 0, -1, 1, 2, 2, -1, -1, -1]
    assert edited.tolist() == [False, False, True, True, True, False, True, True, False, False, False, False]
    # One edit, then an ending: worth less than a whole stem, but found.
    words = [b"idi0ts", b"clwning", b"scun", b"scumbags", b"idle"]
    ends = np.cumsum([len(w) for w in words])
    found, edited = automaton.match(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert found.tolist() == [0, 2, 1, 1, -1] and edited.tolist() == [toxicity.EDITED_START, toxicity.EDITED_START, toxicity.EDITED, toxicity.AS_WRITTEN, 0]


def test_abuse_scores_above_quotation_and_odd_rows_score_low(spark):
    # Made-up texts: the same insults hurled, or reported in quotation marks.
    rng = np.random.default_rng(8)
    filler = [f"word{n}" for n in range(200)]
    plain = lambda: " ".join(rng.choice(filler, 40))
    abuse = [f"{plain()} you {rng.choice(['idiot', 'idi0ts', 'clowns'])} {rng.choice(['idiot', 'clown'])} {plain()}" for _ in range(60)]
    quoted = [f'{plain()} she said "{rng.choice(["idiot", "clown"])}" {plain()}' for _ in range(60)]
    texts, labels = [*abuse, *quoted, *(plain() for _ in range(120))], [1] * 60 + [0] * 180
    model = toxicity.fit_toxicity(pd.DataFrame({"text": texts, "label": labels}), given_terms=["idiot", "clown"])
    tried = [(10, "you idi0ts and clown idiot", "x", 0.0), (11, 'he said "idiot" and left', "x", 0.0), (12, "word1 word2 word3", "x", 0.0)]
    rows = toxicity.score_toxicity(spark.createDataFrame([*tried, *ODD], DOCS), model).collect()
    scores = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(tried) + len(ODD) and scores[10]["score"] > 0.7 > 0.5 > scores[11]["score"]
    assert (scores[10]["n_abuse"], scores[10]["n_quoted"], scores[11]["n_abuse"], scores[11]["n_quoted"]) == (3, 0, 0, 1)
    assert all(scores[i]["score"] == scores[12]["score"] < 0.3 for i in (1, 2, 3, 4))
    assert toxicity.score_toxicity(spark.createDataFrame([], DOCS), model).count() == 0


@pytest.mark.parametrize("job, label, least", [("corpus_quality", "quality", 0.9), ("corpus_toxicity", "toxic", 0.9)])
def test_classifiers_on_held_out_documents(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.01"
    scores = getattr(jobs, job)(spark, folder)
    rows = scores.join(jobs.table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    assert scores.count() == jobs.table(spark, folder, "documents").count()
    assert (rows.predicted == rows[label]).mean() >= least and rows.score.between(0, 1).all()


def test_language_of_held_out_and_odd_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.corpus_languages(spark, folder).join(jobs.table(spark, folder, "documents"), "doc_id").where("held_out").toPandas()
    assert (rows.lang_pred == rows.lang).mean() >= 0.95
    model = language_id.fit_language(pd.DataFrame({"text": ["hello there"] * 5, "label": ["en"] * 5}))
    odd = spark.createDataFrame([*ODD, (9, "123 !?", "x", 0.0)], DOCS)
    assert Counter(r["lang_pred"] for r in language_id.identify_language(odd, model).collect()) == {"und": 4, "en": 2}


def test_quality_of_odd_rows(spark):
    model = quality.fit_quality(pd.DataFrame({"text": ["good words"] * 4, "label": [1, 1, 0, 0]}))
    assert quality.score_quality(spark.createDataFrame(ODD, DOCS), model).where(F.col("score").between(0, 1)).count() == len(ODD)


def test_every_job_takes_odd_tables(spark, data_root):
    folder = f"{data_root}/odd"
    assert jobs.corpus_near_copies(spark, folder).count() == jobs.table(spark, folder, "documents").count()
    assert jobs.archived_pages(spark, folder).count() == jobs.table(spark, folder, "pages").count()
    assert jobs.mixed_corpus(spark, folder).count() > 0
    assert jobs.vector_neighbours(spark, folder).where("rank > 20").count() == 0
