"""Corpus jobs that run each operator with its production settings on a directory of tables.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
Jobs that write files take an ``output`` directory, which defaults to a new one under the shared
checkpoint directory.
"""

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.decontamination import find_contamination
from lapsewatch.llm.language_id import fit_language_model, identify_languages
from lapsewatch.llm.line_dedup import remove_repeated_lines
from lapsewatch.llm.mixing import MixConfig, cycle_weights, plan_mix
from lapsewatch.llm.page_archive import describe_page_archive, write_page_archive
from lapsewatch.llm.quality import fit_quality_model, score_quality
from lapsewatch.llm.simhash import near_duplicate_groups
from lapsewatch.llm.substring_dedup import remove_repeated_passages
from lapsewatch.llm.token_store import read_token_store, write_token_store
from lapsewatch.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from lapsewatch.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
TRAINING_MIX = MixConfig(cycle_weights((5, 2, 1)), total_share=1.5, max_epochs=2)
LINE_ERROR_RATE = 0.05
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items have a matching passage in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token ids, then read back each document's offset and checksum."""
    return write_and_verify_token_store(
        read_corpus_table(spark, data_dir, "documents"), output
    )


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs, error_rate=LINE_ERROR_RATE)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read back each page's record metadata."""
    output_dir = output or new_scratch_path(spark, "page-archive")
    pages = read_corpus_table(spark, data_dir, "pages")
    write_page_archive(pages, output_dir, datetime.now(timezone.utc))
    return describe_page_archive(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents, then score and classify every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return score_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, returning word counts and a hash of each document's remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    text_hash = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def write_and_verify_token_store(
    docs: DataFrame, output: str | None = None
) -> DataFrame:
    """Write a token store, and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The tokenizer is loaded from the directory in the ``TOKENIZER_DIR`` environment variable. The
    checksum is computed over the token ids as little-endian 32-bit integers.
    """
    output_dir = output or new_scratch_path(docs.sparkSession, "token-store")
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    write_token_store(docs, output_dir, tokenizer_path, END_OF_DOCUMENT_ID)
    stored_docs = read_token_store(docs.sparkSession, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
