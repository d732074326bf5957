"""The text operators applied to whole tables: functions of (spark, folder of Parquet tables).

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrat.llm import (decontaminate, html_text, language, lexical_search, licenses, packing, quality, simhash,
                         term_fingerprints, token_files, toxicity, url_filter, whitening)
from quadrat.llm.common import stage
from quadrat.session import run_folder
from quadrat.sources.tables import read_table

#: URL rules of the corpus: host, start of the path, verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A stable fold number of each document, for held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, coverage, tiles."""
    return decontaminate.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = read_table(spark, folder, "documents")
    grammar = toxicity.train(docs, read_table(spark, folder, "labels"), _fold(5) != 0)
    scored = toxicity.score(docs.select("doc_id", "text"), grammar)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics of every document and whether it is kept."""
    measured = quality.measure(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")).drop("text")
    measured = stage(measured, "quality")
    return quality.judge(measured, quality.limits(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, language.train(docs, _fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids."""
    corpus = run_folder(spark, "token-files")
    token_files.write_corpus(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), corpus)
    return token_files.read_corpus(spark, corpus).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return licenses.find_licenses(read_table(spark, folder, "documents"), licenses.known_licenses(spark))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's projections on the 16 main axes of all embeddings, scaled to unit variance."""
    table = read_table(spark, folder, "embeddings")
    # Whole numbers, so that sums over all rows are exact; a vector with a null among them is left out.
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.when(F.abs(c) < float("inf"), F.floor(64 * c) + 1_000_000))
    return whitening.whiten(table.select("vec_id", whole.alias("x")))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item's words."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return term_fingerprints.edited_copies(read_table(spark, folder, "documents"))


# Stages of a corpus pipeline: (spark, docs, folder of tables) -> what is kept of docs.


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.keep_good(docs)


def civil_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that aren't toxic."""
    grammar = toxicity.train(docs, read_table(spark, folder, "labels"), _fold(5) != 0)
    return toxicity.keep_civil(docs, grammar)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontaminate.keep_clean(docs, read_table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents tokenised and packed into sequences of 2048 tokens, ids included."""
    return packing.pack(docs, _tokenizer("byte_bpe_50k.json"))
