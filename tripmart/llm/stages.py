"""Stages of a corpus pipeline: each takes documents and returns those it keeps, or what it makes of them.

All take (spark, docs, tables_dir).  ``docs`` has doc_id, text, lang, source and
n_chars; further columns pass through whatever their names.  Rows may repeat,
and any column may be null.  An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import jobs, personal_data, quality
from tripmart.llm.components import stored

# The mix keeps every document and repeats those of scarce sources, each at most this often.
MIX_EPOCHS = 16


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; a null text is judged as an empty one."""
    model = jobs.quality_model(docs, jobs.table(spark, tables_dir, "labels"))
    return quality.keep_good(docs, model, jobs.GOOD_SCORE)


def _packed(docs: DataFrame) -> DataFrame:
    """The rows as one column, so that columns made beside it cannot clash with theirs."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies, of the smallest id there; ids may repeat.  Texts without words are copies of each other."""
    rows = stored(_packed(docs).withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = jobs.near_copies(rows.select("row", "doc.text"), "row").select("row", "component_id")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"]
    kept = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(first.alias("row")).select("row")
    # Hashing the kept row numbers spares the executors from sorting whole documents.
    return rows.join(kept.hint("shuffle_hash"), "row", "left_semi").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; null and empty texts stay as they are."""
    masked = personal_data.mask_spans(docs, personal_data.fit_spans(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, repeated to bring domains, languages and sources to their target weights.

    Where one source holds most text, ``MIX_EPOCHS`` can end the repeats before that.
    Rows of equal id are repeated alike; those without words or id appear once.
    """
    whole = jobs.mixed(docs, None, MIX_EPOCHS).where("taken_tokens = tokens")
    copies = whole.groupBy("doc_id").agg((F.max("epoch") + 1).alias("copies"))
    met = _packed(docs).join(copies, F.col("doc.doc_id") == copies["doc_id"], "left")
    return met.select("doc", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence; a null text is an empty one."""
    return jobs.packed(docs)
