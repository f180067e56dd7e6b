"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources.scratch import stage

_KEY_TYPE = "struct<doc_id: bigint, content: bigint>"
DOCUMENT_KEY_SCHEMA = f"doc {_KEY_TYPE}"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key(*content_columns: str) -> Column:
    """Build the ``doc`` key used to join results back to their source rows.

    Unlike ``doc_id`` alone, it matches null ids and distinguishes rows that share an id but differ
    in ``text`` or ``content_columns``. Its fields are nullable to match the stored schema, so
    joining with a staged table needs no cast.
    """
    return (
        F.struct("doc_id", F.xxhash64("text", *content_columns))
        .cast(_KEY_TYPE)
        .alias("doc")
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and let Spark clean up upstream shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return stage(df)


def materialize_in_isolated_session(
    df: DataFrame, settings: Mapping[str, str]
) -> DataFrame:
    """Like :func:`settle`, but load into a session copy so ``settings`` affect no other query."""
    spark = df.sparkSession
    isolated_session = spark.newSession()
    inherited_settings = (
        spark.conf.getAll.items() - isolated_session.conf.getAll.items()
    )
    for name, value in (*inherited_settings, *settings.items()):
        isolated_session.conf.set(name, value)
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        return stage(df, isolated_session)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting for actions run inside the ``with`` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
