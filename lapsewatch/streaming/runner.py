"""Shared streaming helpers for deduplicating rows and processing all available data."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# State is unbounded without watermarks, so keep it off-heap and use changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def deduplicate_stream(stream: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate by ``key``, however late duplicates arrive. Rows sharing a key must be identical.

    In a streaming query, Spark shuffles all duplicates before dropping any. Deduplicating within
    each Arrow batch first prevents a heavily duplicated row from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)


def process_available_batches(
    stream: DataFrame,
    stream_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Call ``process_batch`` with each available micro-batch and its batch ID, then stop.

    An interrupted batch is replayed with the same ID on restart, so ``process_batch`` must be
    idempotent. The checkpoint is stored under ``stream_dir``.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{stream_dir}/checkpoint")
        .trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _apply_state_defaults(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults on the session, for a query to copy when it starts.

    The caller's settings take precedence. That includes ``spark.sql.shuffle.partitions``, which
    permanently fixes the number of state partitions for a new checkpoint. Each partition adds a
    state store and its files to every batch, so the default is one per core unless dynamic
    allocation is enabled.
    """
    sc = spark.sparkContext
    defaults = dict(_STATE_DEFAULTS)
    if sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    effective_conf = {
        name: spark.conf.get(name, value) for name, value in defaults.items()
    }
    original_conf = {name: spark.conf.get(name, None) for name in effective_conf}
    for name, value in effective_conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
