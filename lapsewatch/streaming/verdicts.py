"""Streaming jobs that persist email verdicts to avoid duplicate paid validation calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.jobs import usable_jobs
from lapsewatch.operators.outcomes import latest_verdicts
from lapsewatch.plans.maintenance import publish_verdicts
from lapsewatch.plans.validation import get_or_fetch_verdicts, read_stored_verdicts
from lapsewatch.services import Service
from lapsewatch.sources.stores import UpsertTable
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.runner import process_available_batches, deduplicate_stream


def stream_apply_verdicts(
    subscribers: DataFrame, verdict_stream: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update the warehouse's subscriber table with all available verdicts.

    The stream tracks and stores only the latest verdict per subscriber, so an older verdict that
    arrives late has no effect and micro-batches never read the subscribers. Once the backlog is
    empty, the latest verdicts are applied to the current ``subscribers``. Returns the published
    subscribers, each with its ``verdict_no``.
    """
    folder = warehouse.stream_folder("apply_verdicts")
    schema = "id bigint, verdict boolean, verdict_no bigint"
    verdict_table = UpsertTable(warehouse.spark, f"{folder}/winners", schema, ["id"])
    process_available_batches(
        latest_verdicts(verdict_stream), folder, verdict_table.upsert
    )
    published = publish_verdicts(subscribers, verdict_table.read(), warehouse)
    return published.join(verdict_table.read().drop("verdict"), "id", "left")


def stream_validate_once(
    job_stream: DataFrame, validator: Service, warehouse: Warehouse
) -> DataFrame:
    """Validate each distinct email in unchecked jobs once, and count the calls ``saved``.

    An email with no validator response has a null verdict and is retried at the next start.
    """
    spark = warehouse.spark
    folder = warehouse.stream_folder("validate_once")
    counts_table = UpsertTable(
        spark, f"{folder}/demand", "email string, jobs bigint", ["email"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_or_fetch_verdicts(
            counts_table.upsert(batch_df, batch_id), validator, warehouse
        )

    if counts_table.exists():
        get_or_fetch_verdicts(counts_table.read(), validator, warehouse)
    unchecked_jobs = (
        usable_jobs(job_stream).filter(~F.col("checked")).select("job_no", "email")
    )
    job_counts = (
        deduplicate_stream(unchecked_jobs, ["job_no"])
        .groupBy("email")
        .agg(F.count("*").alias("jobs"))
    )
    process_available_batches(job_counts, folder, process_batch)
    counts_with_verdicts = counts_table.read().join(
        read_stored_verdicts(warehouse), "email", "left"
    )
    return counts_with_verdicts.selectExpr(
        "email", "verdict", "jobs", "jobs - 1 AS saved"
    )
