"""Streaming jobs that each consume a feed in the data directory until its backlog is empty."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.outcomes import SENDER, TEMPLATE
from lapsewatch.plans.campaign import Campaign
from lapsewatch.plans.queueing import reconcile_with_trail
from lapsewatch.services import DRY_RUN_VALIDATOR, Service
from lapsewatch.sources.readers import (
    fingerprint_tables,
    read_table,
    read_tables,
    stream_table,
)
from lapsewatch.sources.tables import (
    ACCOUNTS,
    DELIVERY_RECEIPTS,
    EMAIL_VERDICTS,
    JOB_QUEUE,
    ORDERS,
    PAYMENTS,
    SUBSCRIBERS,
    WORKER_LOGS,
)
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming import accounts, deliveries, sessions, verdicts
from lapsewatch.streaming.worker import QueueWorker

_MAIN_QUEUE = f"{JOB_QUEUE.name}.parquet"


def stream_reminders(
    spark: SparkSession,
    data_dir: str,
    *,
    queue: str = _MAIN_QUEUE,
    validator: Service = DRY_RUN_VALIDATOR,
    sender: str = SENDER,
    template: str = TEMPLATE,
    output: str | None = None,
) -> DataFrame:
    """Drain a queue in the data directory and return all messages in the worker outbox."""
    campaign = Campaign(validator, sender=sender, template=template)
    worker = QueueWorker(f"{data_dir}/{queue}", campaign, Warehouse(spark, output))
    worker.work_off()
    return worker.warehouse.worker_outbox.read()


def stream_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    queue: str = _MAIN_QUEUE,
    validator: Service = DRY_RUN_VALIDATOR,
    sender: str = SENDER,
    template: str = TEMPLATE,
    output: str | None = None,
) -> DataFrame:
    """Drain a queue in the data directory and return the worker's cumulative counters."""
    campaign = Campaign(validator, sender=sender, template=template)
    worker = QueueWorker(f"{data_dir}/{queue}", campaign, Warehouse(spark, output))
    worker.work_off()
    return worker.grand_totals()


def stream_job_trail(
    spark: SparkSession,
    data_dir: str,
    *,
    validator: Service = DRY_RUN_VALIDATOR,
    sender: str = SENDER,
    template: str = TEMPLATE,
    output: str | None = None,
) -> DataFrame:
    """Drain the queue and return the audit events recorded for each job.

    Also reconciles the audit trail with the queue, storing each run's progress and adding
    unfinished jobs to the retry queue.
    """
    campaign = Campaign(validator, sender=sender, template=template)
    warehouse = Warehouse(spark, output)
    queued_jobs = read_table(spark, data_dir, JOB_QUEUE)
    QueueWorker(f"{data_dir}/{_MAIN_QUEUE}", campaign, warehouse).work_off()
    reconcile_with_trail(queued_jobs, warehouse)
    return warehouse.job_trail.read().select("job_no", "as_of", "id", "seq", "event")


def stream_apply_verdicts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update each subscriber's validation flags from their latest verdict in the stream."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    verdict_stream = stream_table(spark, data_dir, EMAIL_VERDICTS)
    updated = verdicts.stream_apply_verdicts(
        subscribers, verdict_stream, Warehouse(spark, output)
    )
    return updated.select("id", "checked", "valid", "verdict_no")


def stream_validate_once(
    spark: SparkSession,
    data_dir: str,
    *,
    validator: Service = DRY_RUN_VALIDATOR,
    output: str | None = None,
) -> DataFrame:
    """Validate each unchecked email in the job stream once and count the validator calls saved."""
    jobs = stream_table(spark, data_dir, JOB_QUEUE)
    return verdicts.stream_validate_once(jobs, validator, Warehouse(spark, output))


def stream_delivery_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    window_seconds: int = 600,
    output: str | None = None,
) -> DataFrame:
    """Compute the delivery failure rate over tumbling windows."""
    receipts = stream_table(spark, data_dir, DELIVERY_RECEIPTS)
    return deliveries.stream_delivery_windows(
        receipts, Warehouse(spark, output), window_seconds
    )


def stream_match_receipts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Match jobs to delivery receipts to measure latency from the queue to the mail provider."""
    jobs = stream_table(spark, data_dir, JOB_QUEUE)
    receipts = stream_table(spark, data_dir, DELIVERY_RECEIPTS)
    return deliveries.stream_match_receipts(jobs, receipts, Warehouse(spark, output))


def stream_worker_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap: int = sessions.MAX_GAP_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Sessionize worker logs. Gaps between sessions indicate stalls or restarts."""
    logs = stream_table(spark, data_dir, WORKER_LOGS)
    return sessions.stream_worker_sessions(logs, Warehouse(spark, output), max_gap)


def stream_reliable_accounts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update the list of reliable accounts from the payment stream.

    If another job overwrites a billing table, the next run rebuilds the list from scratch.
    """
    static_dfs = read_tables(spark, data_dir, ACCOUNTS, ORDERS, output=output)
    payments = stream_table(spark, data_dir, PAYMENTS, output)
    fingerprint = fingerprint_tables(
        spark, data_dir, [ACCOUNTS, ORDERS], [PAYMENTS], output
    )
    return accounts.stream_reliable_accounts(
        *static_dfs, payments, Warehouse(spark, output), fingerprint
    )
