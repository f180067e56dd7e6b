"""Five-stage pipeline that turns raw documents into a mixed, tokenised training set.

Each stage reads the full output of the previous one and is materialised as Parquet in the shared
folder before the next starts, so losing an executor recomputes at most part of one stage. All
stages but the last return rows of ``documents`` with their columns unchanged, for any schema.
Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm.decontamination import drop_contaminated
from lapsewatch.llm.frames import settle
from lapsewatch.llm.mixing import mix_sources
from lapsewatch.llm.quality import fit_quality_model, filter_by_quality
from lapsewatch.llm.queries import (
    TRAINING_MIX,
    read_corpus_table,
    write_and_verify_token_store,
)
from lapsewatch.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the quality rules and a model fitted on ``labels``. Null texts are dropped."""
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so every source, including null, meets its target."""
    return mix_sources(docs, TRAINING_MIX)


def store_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row as token ids, including duplicates, and list the token store's contents."""
    return write_and_verify_token_store(docs, output)


STAGES = [
    ("quality_rules", keep_good),
    ("simhash_near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the result of the final stage.

    The token store is written to the new folder ``output``, by default inside the shared folder.
    """
    *transform_stages, (_, write_tokens) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in transform_stages:
        docs = settle(transform(spark, docs, sf_dir))
    return settle(write_tokens(spark, docs, sf_dir, output))
