"""Streaming jobs that monitor the mail provider's failure rate and delivery latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.statuses import was_sent
from lapsewatch.operators.jobs import usable_jobs
from lapsewatch.sources.stores import UpsertTable
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.runner import process_available_batches, deduplicate_stream


def stream_delivery_windows(
    receipt_stream: DataFrame, warehouse: Warehouse, window_seconds: int = 600
) -> DataFrame:
    """Upsert the attempt count and failure rate per event-time window, and return all windows."""
    stream_dir = warehouse.stream_folder(f"delivery_windows_{window_seconds}s")
    schema = "window_start bigint, attempts bigint, sent bigint, failure_rate double"
    table = UpsertTable(
        warehouse.spark, f"{stream_dir}/windows", schema, ["window_start"]
    )
    attempts_df = receipt_stream.select(
        "receipt_no", "attempted_at", was_sent().alias("sent")
    )
    window_stats_df = (
        deduplicate_stream(attempts_df, ["receipt_no"])
        .groupBy(F.window("attempted_at", f"{window_seconds} seconds"))
        .agg(F.count("*").alias("attempts"), F.count_if("sent").alias("sent"))
        .withColumn("window_start", F.unix_seconds("window.start"))
        .withColumn("failure_rate", F.expr("(attempts - sent) / attempts"))
    )
    process_available_batches(window_stats_df, stream_dir, table.upsert)
    return table.read()


def stream_match_receipts(
    job_stream: DataFrame, receipt_stream: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert each task's latency from its first enqueued job to its first 'sent' receipt.

    The streams are unioned into one aggregation whose state is two timestamps per task. A
    stream-stream join would keep every row in state and emit every job-receipt pair for a task.
    """
    stream_dir = warehouse.stream_folder("match_receipts")
    schema = "as_of bigint, id bigint, wait_micros bigint"
    table = UpsertTable(
        warehouse.spark, f"{stream_dir}/matches", schema, ["as_of", "id"]
    )
    queued_df = usable_jobs(job_stream).select("as_of", "id", "enqueued_at")
    sent_df = receipt_stream.filter(was_sent()).selectExpr(
        "as_of", "subscriber_id id", "attempted_at"
    )
    latency_micros = F.unix_micros(F.min("attempted_at")) - F.unix_micros(
        F.min("enqueued_at")
    )
    matches_df = (
        queued_df.unionByName(sent_df, allowMissingColumns=True)
        .groupBy("as_of", "id")
        .agg(latency_micros.alias("wait_micros"))
        .filter(F.isnotnull("wait_micros"))
    )
    process_available_batches(matches_df, stream_dir, table.upsert)
    return table.read()
