"""Versioned, append-only and upsert tables on plain Parquet, designed for safe job reruns.

None of them overwrites or deletes files, and each assumes a single writer at a time. Reads accept
a ``within`` predicate, which can filter on :mod:`~lapsewatch.sources.buckets` if the table has a
``bucket_by`` key.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.sources import files
from lapsewatch.sources.buckets import BUCKET, bucketed_writer

_COMMIT_MARKER = "_COMMITTED"
_BEFORE_FIRST_BATCH = -1
_VERSION_GLOB = "v[0-9]*"
_SAFE_NAME = re.compile(r"[\w.-]*")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from joins and unions."""
    return spark.sql(
        f"SELECT r.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS r) WHERE false"
    )


def list_committed_versions(spark: SparkSession, path: str) -> list[str]:
    """List the committed version directories under ``path``, oldest first."""
    markers = files.glob(spark, f"{path}/{_VERSION_GLOB}/{_COMMIT_MARKER}")
    return [marker.rpartition("/")[0] for marker in markers]


@contextmanager
def new_version(spark: SparkSession, path: str, label: str = "") -> Iterator[str]:
    """Yield the next version directory under ``path``, and commit it if the block succeeds."""
    names = (
        version_dir.rpartition("/")[2]
        for version_dir in files.glob(spark, f"{path}/{_VERSION_GLOB}")
    )
    next_version = 1 + max(
        (int(name[1:].partition("-")[0]) for name in names), default=0
    )
    version_dir = f"{path}/v{next_version:08d}" + (
        f"-{_validate_name(label)}" if label else ""
    )
    yield version_dir
    files.touch(spark, f"{version_dir}/{_COMMIT_MARKER}")


class _ParquetTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.bucket_by = bucket_by

    @cached_property
    def _declared(self) -> dict[str, str]:
        return dict(empty_table(self.spark, self.schema).dtypes)

    def _as_declared(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(f"CAST({c} AS {dtype}) {c}" for c, dtype in self._declared.items())
        )

    def _scan(self, paths: list[str], within: Column | None = None) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        read_schema = f"{self.schema}, {BUCKET} int" if self.bucket_by else self.schema
        df = self.spark.read.schema(read_schema).parquet(*paths)
        return (df if within is None else df.filter(within)).selectExpr(*self._declared)


class VersionedTable(_ParquetTable):
    """A table that is replaced in full or one partition at a time.

    Each write goes to a new directory, such as ``outbox/as_of=1704067200/v00000002``, which becomes
    visible to readers once committed. A failed write therefore leaves the previous version
    readable, and a job can replace a table that it is reading.
    """

    def write(
        self,
        rows: DataFrame,
        *,
        label: str = "",
        verify: Callable[[DataFrame], None] | None = None,
        **partition: object,
    ) -> DataFrame:
        """Replace the given partition with ``rows`` and return the written rows.

        ``label`` identifies the operation that produced this version; see :meth:`has`. ``verify``
        is called with the written rows before the commit, and can raise to abort it.
        """
        if set(partition) != set(self.partition_by):
            raise ValueError(
                f"a write to {self.path} must name {list(self.partition_by)}"
            )
        with new_version(self.spark, self._location(partition), label) as version_dir:
            bucketed_writer(self._as_declared(rows), self.bucket_by).parquet(
                version_dir
            )
            written_df = self._scan([version_dir])
            if verify:
                verify(written_df)
        return written_df

    def write_once(self, rows: DataFrame, **partition: object) -> DataFrame:
        """Write ``rows`` only if the partition does not exist, and return its stored rows."""
        return (
            self.read(**partition)
            if self.exists(**partition)
            else self.write(rows, **partition)
        )

    def read(self, within: Column | None = None, **partition: object) -> DataFrame:
        """Read the current version of each matching partition. A list matches any of its values."""
        return self._scan(self._current(partition), within)

    def has(self, label: str) -> bool:
        """Return whether a version with this label has ever been committed."""
        versions = list_committed_versions(self.spark, self._location({}))
        return any(
            path.rpartition("/")[2].partition("-")[2] == label for path in versions
        )

    def exists(self, **partition: object) -> bool:
        """Return whether a matching partition has been committed, even an empty one."""
        return bool(self._current(partition))

    def partition_values(self, key: str) -> list[str]:
        """List the values of a partition key that have a committed version."""
        versions = self._current({})
        return sorted(
            {path.rpartition(f"/{key}=")[2].partition("/")[0] for path in versions}
        )

    def superseded(self) -> list[str]:
        """List the superseded version directories, for a retention job to delete."""
        versions = list_committed_versions(self.spark, self._location({}))
        return sorted(set(versions) - set(self._current({})))

    def _location(self, partition: dict) -> str:
        if unknown_keys := set(partition) - set(self.partition_by):
            raise ValueError(
                f"{self.path} is not partitioned by {sorted(unknown_keys)}"
            )
        segments = (
            f"{key}={_glob_pattern(partition.get(key))}" for key in self.partition_by
        )
        return "/".join([self.path, *segments])

    def _current(self, partition: dict) -> list[str]:
        versions = list_committed_versions(self.spark, self._location(partition))
        return list({path.rpartition("/")[0]: path for path in versions}.values())


class AppendOnlyTable(_ParquetTable):
    """An append-only table whose directory can be used as a streaming source."""

    def exists(self) -> bool:
        """Return whether the table has been written to, even by an empty append."""
        return bool(files.glob(self.spark, self.path))

    def read(self, within: Column | None = None) -> DataFrame:
        """Read a snapshot of the currently stored rows."""
        df = self._scan([self.path] if self.exists() else [], within)
        # Spark would shuffle the other side of a join before finding that no partition matches.
        if self.partition_by and within is not None and not df.rdd.getNumPartitions():
            return empty_table(self.spark, self.schema)
        return df

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``. Tasks commit independently, so a failed job keeps its partial output."""
        writer = bucketed_writer(
            self._as_declared(rows), self.bucket_by, self.partition_by
        )
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        writer.parquet(self.path, mode="append")

    def append_missing(
        self, rows: DataFrame, key: Sequence[str], within: Column | None = None
    ) -> None:
        """Append only the ``rows`` whose ``key`` is not already in the table.

        ``within`` is a predicate on the key that all input rows must satisfy, such as their run.
        Stored rows that don't match are skipped, so the cost doesn't grow with the table's history.
        """
        self.append(rows.join(self.read(within).select(*key), list(key), "left_anti"))


def min_max_filter(rows: DataFrame, column: str) -> Column:
    """Build a range filter on ``column`` from its minimum and maximum values in ``rows``."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    return F.col(column).between(low, high)


class UpsertTable:
    """A streaming sink to which each micro-batch writes only the keys that it changed.

    A batch replaces all earlier rows for its keys, and a replayed batch replaces its previous
    attempt. Every ``fold_every`` batches the changes are compacted into a new base snapshot, so
    reads don't slow down as batches accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: str | None = None,
        fold_every: int = 32,
    ) -> None:
        self.key, self.fold_every = list(key), fold_every
        self._bases = VersionedTable(
            spark, f"{path}/base", schema, ["batch"], bucket_by
        )
        self._changes = VersionedTable(
            spark, f"{path}/changes", f"{schema}, batch_id bigint", ["batch"], bucket_by
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._changes.exists()

    def start_from(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial snapshot, unless one already exists."""
        self._bases.write_once(rows, batch=_BEFORE_FIRST_BATCH)

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the changes from one micro-batch and return the written rows."""
        written_df = self._changes.write(
            rows.withColumn("batch_id", F.lit(batch_id)), batch=batch_id
        )
        if (batch_id + 1) % self.fold_every == 0:
            self._bases.write(
                self._overlay(self.read(before=batch_id), written_df), batch=batch_id
            )
        return written_df.drop("batch_id")

    def read(
        self, within: Column | None = None, before: float = float("inf")
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before the given batch.

        ``within`` must be a predicate on the key.
        """
        base_id = max(_list_batch_ids(self._bases, before), default=_BEFORE_FIRST_BATCH)
        change_ids = [
            batch for batch in _list_batch_ids(self._changes, before) if batch > base_id
        ]
        base_df = self._bases.read(within, batch=base_id)
        if not change_ids:
            return base_df
        changes_df = self._changes.read(within, batch=change_ids)
        if len(change_ids) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("batch_id"))
            )
            changes_df = changes_df.withColumn("age", recency_rank).filter("age = 1")
        return self._overlay(base_df, changes_df)

    def _overlay(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = rows.join(changes_df.select(*self.key), self.key, "left_anti")
        return changes_df.select(*rows.columns).unionByName(unchanged_df)


def _list_batch_ids(table: VersionedTable, before: float) -> list[int]:
    return [
        batch for batch in map(int, table.partition_values("batch")) if batch < before
    ]


def _glob_pattern(value: object) -> str:
    if isinstance(value, list):
        return "{" + ",".join(map(_validate_name, value)) + "}"
    return "*" if value is None else _validate_name(value)


def _validate_name(name: object) -> str:
    if not _SAFE_NAME.fullmatch(str(name)):
        raise ValueError(f"{name!r} cannot be part of a folder name")
    return str(name)
