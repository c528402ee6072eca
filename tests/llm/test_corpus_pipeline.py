"""The stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import jobs, mixing, stages

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_mix_keeps_every_document_and_reaches_the_weights(spark):
    leaves = [("en", "src1", 60), ("en", "src2", 60), ("de", "src1", 30), ("en", "src10", 100), ("de", "src10", 40)]
    rows = [(lang, source) for lang, source, count in leaves for _ in range(count)]
    docs = [(i, "ten words " * 5, lang, source, 50) for i, (lang, source) in enumerate(rows)]
    docs += [(1000, "", "en", "src1", 0), (1001, None, "en", "src1", None)]
    mixed = stages.mix_to_weights(spark, spark.createDataFrame(docs, DOCS), "").collect()
    assert {tuple(r) for r in mixed} == set(docs)
    counts = Counter(("curated" if r["source"] == "src10" else "crawl", r["lang"]) for r in mixed if r["text"])
    # Three to one by domain, and two to one by language in each.
    assert counts == {("curated", "en"): 360, ("curated", "de"): 180, ("crawl", "en"): 120, ("crawl", "de"): 60}


def test_one_row_of_each_group_is_kept_when_ids_repeat(spark):
    copied, other = "the same few words about a quiet harbour town", "entirely different remarks on growing winter wheat"
    texts = [(7, copied), (5, copied), (5, copied), (7, other), (None, copied)]
    docs = spark.createDataFrame([(i, text, "en", "src1", len(text)) for i, text in texts], DOCS)
    kept = stages.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(5, copied), (7, other)]


def test_whole_documents_are_not_sorted_to_drop_copies(spark):
    docs = spark.createDataFrame([(i, f"remark {i % 3} on the harbour", "en", "src1", 25) for i in range(9)], DOCS)
    plan = stages.keep_one_of_each_group(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert len(joins) == 1 and "ShuffledHashJoin" in joins[0]


def test_one_large_source_does_not_repeat_the_others_and_itself():
    supply = {("a", "x"): 1000.0, ("a", "y"): 10.0, ("b", "z"): 500.0}
    budget = mixing.whole_budget(supply, 4, {})
    assert mixing.leaf_budgets(budget, {p: 4 * n for p, n in supply.items()}, {}) == {("a", "x"): 1000, ("a", "y"): 40, ("b", "z"): 1040}


def test_all_stages_on_odd_rows_with_any_column_names(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    docs = jobs.table(spark, folder, "documents")
    named = docs.select("*", *[F.lit(name).alias(name) for name in ("_row", "row", "doc", "_copies", "copies", "_copy", "score", "id", "bits")])
    before = named.count()
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, named, folder)
        if name != "pack":
            assert result.columns == named.columns
            assert result.where(" or ".join(f"`{c}` <> '{c}'" for c in named.columns[len(docs.columns) :])).count() == 0
        result.write.parquet(f"{scratch}/{name}")
        named = spark.read.parquet(f"{scratch}/{name}")
        assert named.count() > 0 and (name not in ("quality", "near_copies") or named.count() < before)
    tokens = named.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert tokens.where(f"n <> end or n > {jobs.SEQUENCE_TOKENS}").count() == 0
    assert all(stage(spark, docs.limit(0), folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
