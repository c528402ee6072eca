"""Corpus jobs over a folder of tables, each applying one operator to a whole table.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html).  Classifiers learn from one part of the labelled rows;
the rest, marked ``held_out``, serves to measure them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import alignment, language_id, lexical_search, licenses, mixing, packing, personal_data, pivot_index, quality, simhash, top_k, toxicity, warc
from tripmart.llm.samples import labelled_sample
from tripmart.settings import new_work_dir
from tripmart.sources.storage import qualify

LANGUAGE_TEXTS = 600  # labelled texts per language to learn from
QUALITY_TEXTS = 1_500  # per label
TOXICITY_TEXTS = 1_500  # per label

GOOD_SCORE = 0.3
TOXIC_SCORE = 0.7
NEAR_COSINE = 0.9
SHINGLE_WORDS = 3
FINGERPRINT_BITS_APART = 3
SEQUENCE_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
NEIGHBOURS = 20
FOUND_DOCUMENTS = 10
QUERY_EVERY = 20
ARCHIVE_DATE = "2026-01-01T00:00:00Z"

# Domains group sources; tokens go to curated and crawled text three to one, and to English twice what other languages get.
CURATED_SOURCES = [f"src{i}" for i in range(10, 20)]
MIX_PATH = ("domain", "lang", "source")
MIX_WEIGHTS = {("curated",): 3.0, ("curated", "en"): 2.0, ("crawl", "en"): 2.0}
MIX_SHARE = 0.5  # of all tokens of the corpus
MIX_EPOCHS = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(id_col: str, folds: int) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents whose language is known."""
    docs = table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    sample = labelled_sample(docs, docs.where(~held_out), "doc_id", "text", "lang", LANGUAGE_TEXTS)
    found = language_id.identify_language(docs, language_id.fit_language(sample))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "confident")


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs, held_out = table(spark, tables_dir, "documents"), _fold("doc_id", 3) == 1
    sample = labelled_sample(docs, table(spark, tables_dir, "labels").where(~held_out), "doc_id", "text", "toxic", TOXICITY_TEXTS)
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample))
    toxic = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return found.select("doc_id", held_out.alias("held_out"), "score", toxic, "n_abuse", "n_quoted")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learned from the labelled documents that are not held out."""
    learned_from = labels.where(_fold("doc_id", 5) != 0)
    return quality.fit_quality(labelled_sample(docs, learned_from, "doc_id", "text", "quality", QUALITY_TEXTS))


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = table(spark, tables_dir, "documents")
    scores = quality.score_quality(docs, quality_model(docs, table(spark, tables_dir, "labels")))
    good = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", good)


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the spans of fixed format."""
    docs = table(spark, tables_dir, "documents")
    found = personal_data.find_spans(docs, personal_data.fit_spans(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def near_copies(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Fingerprint and group of every document."""
    found = simhash.simhash_components(docs, SHINGLE_WORDS, FINGERPRINT_BITS_APART, id_col)
    return found.select(id_col, simhash.hexadecimal(F.col("bits")).alias("fingerprint"), "component_id")


def corpus_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints nearly agree."""
    return near_copies(table(spark, tables_dir, "documents"))


def vector_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that point nearly the same way."""
    return pivot_index.near_vectors(table(spark, tables_dir, "embeddings"), NEAR_COSINE)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    """A tokenizer's definition; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json(tokenizer_dir: str | None = None) -> str:
    """The definition of the tokenizer that packing counts by."""
    return tokenizer_file(TOKENIZER_FILE, tokenizer_dir).decode("utf-8")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer align in every document."""
    byte_level, pieces = tokenizer_file(BYTE_TOKENIZER_FILE).decode("utf-8"), tokenizer_file(PIECE_TOKENIZER_FILE)
    return alignment.align_tokenizers(table(spark, tables_dir, "documents"), byte_level, pieces)


def packed(docs: DataFrame) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_json(), SEQUENCE_TOKENS)


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed into sequences of fixed length."""
    return packed(table(spark, tables_dir, "documents"))


def mixed(docs: DataFrame, share: float | None = MIX_SHARE, epochs: int = MIX_EPOCHS) -> DataFrame:
    """Documents chosen to the target mix; a document's tokens are counted as its words."""
    domain = F.when(F.col("source").isin(CURATED_SOURCES), "curated").otherwise("crawl")
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda word: word != ""))
    counted = docs.select("doc_id", domain.alias("domain"), "lang", "source", words.alias("tokens"))
    return mixing.mix_sources(counted, MIX_PATH, "tokens", share, MIX_WEIGHTS, epochs)


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mix, with the epoch and the part of each that is used."""
    return mixed(table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest inner products of every twentieth embedding with all others, on a grid of 1/64."""
    vectors = table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    grid = vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_k.top_k_products(grid.where(F.col("vec_id") % QUERY_EVERY == 0), grid, NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def corpus_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that share most with each item of a benchmark."""
    found = lexical_search.search_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), FOUND_DOCUMENTS)
    return found.select("item_id", "rank", "doc_id", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read the archives back."""
    folder = qualify(spark, new_work_dir(spark, "web-archives"))
    archives = warc.write_archives(table(spark, tables_dir, "pages"), folder, ARCHIVE_DATE)
    records = warc.read_archives(archives, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
