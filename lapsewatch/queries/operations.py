"""Audit past runs using the job queue, worker logs and external service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.expiry import utc_date
from lapsewatch.operators import (
    estimates,
    jobs,
    outcomes,
    providers,
    renewals,
    worker_logs,
)
from lapsewatch.plans import queueing
from lapsewatch.plans.archives import archive_worker_logs
from lapsewatch.queries import DRY_RUN_AS_OF
from lapsewatch.sources.log_files import has_worker_logs, read_worker_logs
from lapsewatch.sources.readers import read_table, read_tables
from lapsewatch.sources.stores import empty_table
from lapsewatch.sources.tables import (
    DELIVERY_RECEIPTS,
    EMAIL_VERDICTS,
    JOB_QUEUE,
    SUBSCRIBERS,
    WORKER_LOGS,
)
from lapsewatch.sources.warehouse import Warehouse


def decode_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse queued job payloads into typed columns and flag corrupt records."""
    queue = read_table(spark, data_dir, JOB_QUEUE).select("job_no", "as_of", "payload")
    return jobs.decode_jobs(queue.distinct()).drop("payload")


def stale_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that should not be replayed because the subscriber changed after enqueueing."""
    return jobs.stale_jobs(*read_tables(spark, data_dir, JOB_QUEUE, SUBSCRIBERS))


def missed_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who were due for a reminder in a past run but were not queued."""
    return jobs.missed_reminders(*read_tables(spark, data_dir, SUBSCRIBERS, JOB_QUEUE))


def run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and percentage of queued jobs completed per run."""
    return jobs.run_progress(
        read_table(spark, data_dir, JOB_QUEUE), _read_handled_jobs(spark, data_dir)
    )


def requeue_lost_jobs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Add unfinished jobs from crashed or stopped runs to the retry queue."""
    queue = read_table(spark, data_dir, JOB_QUEUE)
    handled_df = _read_handled_jobs(spark, data_dir)
    retry_queue = queueing.requeue_lost_jobs(
        queue, handled_df, Warehouse(spark, output)
    )
    return retry_queue.select("as_of", "id", "job_no", "payload")


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct subscriber change history from the snapshots in queued jobs."""
    return renewals.subscriber_history(read_table(spark, data_dir, JOB_QUEUE))


def renewal_after_reminder(
    spark: SparkSession, data_dir: str, *, as_of: int = DRY_RUN_AS_OF
) -> DataFrame:
    """Report renewal rates by number of reminders sent."""
    tables = read_tables(spark, data_dir, JOB_QUEUE, DELIVERY_RECEIPTS, SUBSCRIBERS)
    return renewals.renewal_after_reminder(*tables, as_of)


def parse_worker_logs(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Archive the workers' text logs as a typed event table."""
    events = archive_worker_logs(
        read_worker_logs(spark, data_dir), Warehouse(spark, output)
    )
    return events.drop("raw_line", "run_day")


def job_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each job's duration and outcome (sent, skipped or lost) from the worker logs."""
    return worker_logs.job_traces(read_worker_logs(spark, data_dir))


def cumulative_spend(
    spark: SparkSession, data_dir: str, *, unit_cost: int = outcomes.UNIT_COST
) -> DataFrame:
    """Report address validation spend per run day, with a running total.

    Includes charges from both the worker logs and this library's run summaries in ``data_dir``.
    """
    summaries = Warehouse(spark, data_dir).run_summaries
    daily_df = worker_logs.daily_spend(
        _read_logs(spark, data_dir, optional=summaries.exists()), unit_cost
    )
    if summaries.exists():
        combined_df = daily_df.union(
            summaries.read().select(utc_date(F.col("as_of")), "spent")
        )
        daily_df = combined_df.groupBy("run_day").agg(F.sum("spent").alias("spent"))
    return outcomes.cumulative_spend(daily_df, order_by="run_day")


def repeat_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend wasted on validating the same subscriber more than once."""
    return worker_logs.repeat_charges(read_worker_logs(spark, data_dir))


def duplicate_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that were sent multiple reminders on the same day."""
    return worker_logs.duplicate_sends(read_worker_logs(spark, data_dir))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's duration and throughput to help size the worker pool."""
    return worker_logs.run_throughput(read_worker_logs(spark, data_dir))


def approx_service_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency of the validator and the mail transport."""
    return estimates.service_latency(read_worker_logs(spark, data_dir))


def delivery_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    window_seconds: int = 600,
    min_failure_rate: float = 0.8,
    conclusive_attempts: int = 10,
) -> DataFrame:
    """Detect mail provider outages and count the failed attempts in each."""
    receipts = read_table(spark, data_dir, DELIVERY_RECEIPTS)
    return providers.delivery_outages(
        receipts, window_seconds, min_failure_rate, conclusive_attempts
    )


def unconfirmed_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reminders that a worker logged as mailed but the provider never confirmed."""
    receipts = read_table(spark, data_dir, DELIVERY_RECEIPTS)
    logged_jobs_df = worker_logs.logged_jobs(read_worker_logs(spark, data_dir))
    return providers.unconfirmed_sends(logged_jobs_df, receipts)


def verdict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers with conflicting validator verdicts."""
    return providers.verdict_conflicts(read_table(spark, data_dir, EMAIL_VERDICTS))


def _read_handled_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``run_day, id`` for jobs marked done in worker logs or this library's audit trail."""
    job_trail = Warehouse(spark, data_dir).job_trail
    done_df = worker_logs.step_lines(
        _read_logs(spark, data_dir, optional=job_trail.exists()), "done"
    )
    return done_df.select("run_day", "id").union(jobs.closed_tasks(job_trail.read()))


def _read_logs(spark: SparkSession, data_dir: str, optional: bool) -> DataFrame:
    if optional and not has_worker_logs(spark, data_dir):
        return empty_table(spark, WORKER_LOGS.schema)
    return read_worker_logs(spark, data_dir)
