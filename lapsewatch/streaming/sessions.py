"""Sessionization of the workers' log streams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.bitsets import bitmap_word_agg, bitmap_word_index
from lapsewatch.operators.worker_logs import split_lines
from lapsewatch.sources.buckets import collect_buckets, in_buckets
from lapsewatch.sources.stores import UpsertTable
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.runner import process_available_batches

# Maximum expected duration of an email validation call.
MAX_GAP_SECONDS = 60

_SPAN_SCHEMA = "log_file string, first_at bigint, last_at bigint, line_count bigint"
_SLOT_BITMAP_SCHEMA = f"{_SPAN_SCHEMA}, slot bigint, word bigint"


def stream_worker_sessions(
    log_stream: DataFrame, warehouse: Warehouse, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Publish each log file's sessions, split at inactivity gaps of over ``max_gap`` seconds.

    A late-arriving line can merge two sessions that were published long ago, which Spark's built-in
    session windows can only report by emitting all sessions in every batch. Instead, the stream
    aggregates lines into time slots of ``max_gap`` seconds, which cannot contain a session break,
    and each micro-batch rebuilds sessions from those slots for the affected files only.

    Line numbers are tracked in a bitmap of 64-bit words. Duplicates set the same bit, which
    deduplicates them without a state row per line.
    """
    spark = warehouse.spark
    folder = warehouse.stream_folder(f"worker_sessions_{max_gap}s")
    key_cols = ["log_file", "slot", "word"]
    slots = UpsertTable(
        spark, f"{folder}/slots", _SLOT_BITMAP_SCHEMA, key_cols, bucket_by="log_file"
    )
    sessions = UpsertTable(spark, f"{folder}/sessions", _SPAN_SCHEMA, ["log_file"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_files = slots.upsert(batch_df, batch_id).select("log_file").distinct()
        bucket_slots = slots.read(
            in_buckets(affected_files.agg(collect_buckets("log_file")).first()[0])
        )
        sessions.upsert(
            _sessionize_slots(bucket_slots, max_gap).join(affected_files, "log_file"),
            batch_id,
        )

    slot_activity = (
        split_lines(log_stream)
        .filter(F.isnotnull("logged_at"))
        .withColumn("slot", F.floor(F.col("logged_at") / max_gap))
        .withColumn("word", bitmap_word_index("line_no"))
        .groupBy(*key_cols)
        .agg(
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.bit_count(bitmap_word_agg("line_no")).alias("line_count"),
        )
    )
    process_available_batches(slot_activity, folder, process_batch)
    return sessions.read()


def _sessionize_slots(slot_activity: DataFrame, max_gap: int) -> DataFrame:
    """Merge time slots into sessions.

    A file's window partition has at most one row per ``max_gap`` seconds, regardless of line count.
    """
    file_window = Window.partitionBy("log_file").orderBy("slot")
    gap = F.col("first_at") - F.lag("last_at").over(file_window)
    slots = _merge_spans(slot_activity, "slot").withColumn("after_break", gap > max_gap)
    sessionized = slots.withColumn(
        "session", F.count_if("after_break").over(file_window)
    )
    return _merge_spans(sessionized, "session")


def _merge_spans(spans: DataFrame, group_col: str) -> DataFrame:
    return spans.groupBy("log_file", group_col).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("line_count").alias("line_count"),
    )
