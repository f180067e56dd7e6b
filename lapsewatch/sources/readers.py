"""Batch and streaming readers for the declared tables."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources import files
from lapsewatch.sources.stores import list_committed_versions, empty_table
from lapsewatch.sources.tables import Field, Table

logger = logging.getLogger(__name__)

# Approximate maximum size of a micro-batch when processing a backlog.
MICRO_BATCH_BYTES = 64 * 2**30

_MAX_CONNECTIONS = 16

# Text format options that preserve empty strings, line breaks, leading and trailing whitespace,
# and decimal precision.
_FORMAT_DEFAULTS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "mode": "FAILFAST",
    },
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
}


def resolve_table_path(
    spark: SparkSession, data_dir: str, table: Table, output: str | None = None
) -> str:
    """Return the path of the current version of ``table``. All readers resolve paths this way.

    Uses the latest committed version in ``output``, or failing that in ``data_dir``. If neither
    has one, falls back to ``<data_dir>/<name>.parquet``, which may be a file or a directory.
    """
    source_path = f"{data_dir}/{table.name}.parquet"
    for base_dir in filter(None, (output, data_dir)):
        for version in list_committed_versions(spark, f"{base_dir}/{table.name}")[-1:]:
            if files.get_modification_time(
                spark, source_path
            ) > files.get_modification_time(spark, version):
                logger.warning(
                    "%s has changed since %s took its place", source_path, version
                )
            return version
    return source_path


def fingerprint_tables(
    spark: SparkSession,
    data_dir: str,
    static_tables: Sequence[Table],
    streaming_tables: Sequence[Table] = (),
    output: str | None = None,
) -> str:
    """Return a short hash that changes when any file in ``static_tables`` or the version of any of
    the ``streaming_tables`` changes. Only file metadata is read."""
    paths = [
        resolve_table_path(spark, data_dir, table, output) for table in static_tables
    ]
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    files_hash = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    versions = [
        files.qualify_path(spark, resolve_table_path(spark, data_dir, table, output))
        for table in streaming_tables
    ]
    return hashlib.sha256(repr((files_hash, versions)).encode()).hexdigest()[:16]


def read_table(
    spark: SparkSession, data_dir: str, table: Table, output: str | None = None
) -> DataFrame:
    """Read the current version of ``table`` with its declared schema."""
    return spark.read.schema(table.schema).parquet(
        resolve_table_path(spark, data_dir, table, output)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table, output: str | None = None
) -> list[DataFrame]:
    """Read each of ``tables`` with :func:`read_table`."""
    return [read_table(spark, data_dir, table, output) for table in tables]


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether ``data_dir`` contains any version of ``table``."""
    return bool(files.glob(spark, resolve_table_path(spark, data_dir, table)))


def read_optional_feed(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    """Read an optional feed, such as provider receipts, or return an empty DataFrame if absent."""
    if has_table(spark, data_dir, feed):
        return read_table(spark, data_dir, feed)
    logger.warning("%s has no %s; going on without them", data_dir, feed.name)
    return empty_table(spark, feed.schema)


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, output: str | None = None
) -> DataFrame:
    """Read the current version of ``table`` as a file stream.

    A checkpoint is valid for only one version. If jobs replace the table, name the checkpoint
    using :func:`fingerprint_tables`.
    """
    return stream_files(
        spark, resolve_table_path(spark, data_dir, table, output), table
    )


def stream_files(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet directory or a single file with the declared schema of ``table``."""
    if not files.glob(spark, path):
        raise FileNotFoundError(f"there is no {table.name} feed at {path}")
    reader = spark.readStream.schema(table.schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
    # The file source accepts a single file only when its path is a glob pattern.
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def scan_table(
    spark: SparkSession,
    source: str,
    table: Table,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read ``table`` from any Spark data source and conform it to the declared schema.

    ``source`` is a path, or a table name for the ``jdbc`` format. A missing column raises
    immediately, and a value that cannot be cast fails the job that reads it.
    """
    if source_format == "jdbc":
        df = _read_database(spark, source, options)
    else:
        options = {**_FORMAT_DEFAULTS.get(source_format, {}), **options}
        df = spark.read.load(source, format=source_format, **options)
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing := [name for name in table.columns if name not in source_types]:
        raise ValueError(
            f"{source} lacks the declared columns {missing} of {table.name}"
        )
    return df.select(
        *(
            _cast_or_fail(table, field, source_types[field.name])
            for field in table.fields
        )
    )


def _read_database(
    spark: SparkSession, table_name: str, options: dict[str, str]
) -> DataFrame:
    """Read a JDBC table partitioned by ID range, as Spark would otherwise use a single task."""
    partition_options = {}
    if "partitionColumn" not in options:
        bounds_query = (
            f"(SELECT MIN(id) AS low_id, MAX(id) AS high_id FROM {table_name}) bounds"
        )
        min_id, max_id = spark.read.load(
            format="jdbc", dbtable=bounds_query, **options
        ).first()
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": int(min_id or 0),
            "upperBound": int(max_id or 0),
            "numPartitions": min(
                spark.sparkContext.defaultParallelism, _MAX_CONNECTIONS
            ),
        }
    return spark.read.load(
        format="jdbc", dbtable=table_name, **{**partition_options, **options}
    )


def _cast_or_fail(table: Table, field: Field, source_type: str) -> Column:
    value = F.col(field.name)
    if source_type != field.type:
        cast_value = value.try_cast(field.type)
        error_prefix = F.lit(
            f"{table.name}.{field.name} is declared {field.type} but holds "
        )
        cast_error = F.raise_error(F.concat(error_prefix, value.cast("string")))
        value = F.when(value.isNotNull() & cast_value.isNull(), cast_error).otherwise(
            cast_value
        )
    return value.alias(field.name)
