"""Encode and decode queued jobs, and reconcile them against the expected work.

A *task* is one subscriber in one run. It may have been queued as several jobs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.expiry import (
    DAY,
    LEAD_DAYS,
    epoch_day,
    is_due,
    matching_lead,
    utc_date,
)
from lapsewatch.functions.payloads import decode_payload, encode_payload
from lapsewatch.operators.outcomes import CLOSING_SEQ, job_events_sql
from lapsewatch.operators.skew import find_hot_keys, salted_join

_MAX_BROADCAST_RUNS = 100_000
_JOB = ["as_of", "job_no"]
_CLOSING_EVENT = """
    CASE WHEN corrupt THEN 'corrupt' WHEN sendable THEN 'sent' WHEN decided THEN 'skipped' END
"""


def encode_jobs(due_subscribers: DataFrame) -> DataFrame:
    """Return the ``id`` and JSON ``payload`` of each subscriber."""
    return due_subscribers.select("id", encode_payload().alias("payload"))


def decode_jobs(jobs: DataFrame) -> DataFrame:
    """Add the seven subscriber columns and ``corrupt`` to a table or stream of jobs.

    All seven columns are null for a corrupt job. Duplicate rows are preserved.
    """
    # The generator stops the optimizer from duplicating the parse in later filters and projections.
    decoded = jobs.select("*", F.inline(F.array(decode_payload(F.col("payload")))))
    return decoded.withColumn("corrupt", F.isnull("id"))


def usable_jobs(jobs: DataFrame) -> DataFrame:
    """Decode jobs and filter out the corrupt ones."""
    return decode_jobs(jobs).filter(~F.col("corrupt")).drop("corrupt")


def progress_columns() -> list[Column]:
    """Derive ``percent`` and ``finished`` from ``jobs`` and ``handled``. Empty runs are finished."""
    return [
        F.expr("CAST(IF(jobs = 0, 100, 100 * handled DIV jobs) AS INT) AS percent"),
        F.expr("handled >= jobs AS finished"),
    ]


def run_progress(jobs: DataFrame, handled: DataFrame) -> DataFrame:
    """Count the tasks of each run and how many appear in ``handled`` (``run_day, id``)."""
    # Corrupt jobs deduplicate to one row with a null id, which keeps their run in the result.
    tasks = decode_jobs(jobs).select("as_of", "id").distinct()
    handled_tasks = (
        handled.select("run_day", "id").distinct().withColumn("done", F.lit(True))
    )
    return (
        _with_run_day(tasks)
        .join(handled_tasks, ["run_day", "id"], "left")
        .groupBy("as_of")
        .agg(F.count("id").alias("jobs"), F.count("done").alias("handled"))
        .select("*", *progress_columns())
    )


def find_unhandled_jobs(jobs: DataFrame, handled: DataFrame) -> DataFrame:
    """Return the latest usable job of each task missing from ``handled`` (``run_day, id``)."""
    latest_job = F.max("job_no").alias("job_no"), F.max_by("payload", "job_no").alias(
        "payload"
    )
    tasks = _with_run_day(usable_jobs(jobs).groupBy("as_of", "id").agg(*latest_job))
    handled_tasks = handled.select("run_day", "id").distinct()
    unhandled_tasks = tasks.join(handled_tasks, ["run_day", "id"], "left_anti")
    return unhandled_tasks.select("as_of", "id", "job_no", "payload")


def job_events(outcomes: DataFrame) -> DataFrame:
    """Explode outcomes into ``seq, event`` rows. Only a ``decided`` job gets a closing event."""
    return outcomes.selectExpr("*", job_events_sql(_CLOSING_EVENT)).filter(
        F.isnotnull("event")
    )


def closed_tasks(audit_trail: DataFrame) -> DataFrame:
    """Return ``run_day, id`` for usable jobs with a closing event in a worker's audit trail."""
    return _with_run_day(_closing_events(audit_trail)).select("run_day", "id").dropna()


def audit_trail_progress(jobs: DataFrame, audit_trail: DataFrame) -> DataFrame:
    """Count each run's distinct jobs, including corrupt ones, and how many have a closing event."""
    joined = (
        jobs.select(*_JOB).distinct().join(_closing_events(audit_trail), _JOB, "left")
    )
    counts = F.count("*").alias("jobs"), F.count("event").alias("handled")
    return joined.groupBy("as_of").agg(*counts).select("*", *progress_columns())


def open_jobs(jobs: DataFrame, audit_trail: DataFrame) -> DataFrame:
    """Return distinct jobs without a closing event, with the subscriber ``id`` (null if corrupt)."""
    pending_jobs = jobs.distinct().join(_closing_events(audit_trail), _JOB, "left_anti")
    return decode_jobs(pending_jobs).select(*jobs.columns, "id")


def missed_reminders(
    subscribers: DataFrame, jobs: DataFrame, lead_days: Sequence[int] = LEAD_DAYS
) -> DataFrame:
    """Find subscribers who were due in a run, based on current expiry, but had no usable job in it.

    The expiry day is the join key for runs and subscribers, since a run's windows span few days.
    """
    as_of, validts = F.col("as_of"), F.col("validts")
    runs = jobs.select("as_of").distinct()
    run_count, min_as_of, max_as_of = (
        runs.agg(F.count("*"), F.min(as_of), F.max(as_of)).fillna(0).first()
    )
    offsets = sorted({lead - days_back for lead in lead_days for days_back in (0, 1)})
    expiry_days = F.array(*(epoch_day(as_of) + offset for offset in offsets))
    run_days = runs.withColumn("day", F.explode(expiry_days))
    expiring = subscribers.filter(
        validts.between(min_as_of, max_as_of + max(lead_days) * DAY)
    )
    expiring = expiring.select("id", "validts", epoch_day(validts).alias("day"))
    if run_count <= _MAX_BROADCAST_RUNS:
        candidates = expiring.join(F.broadcast(run_days), "day")
    else:
        candidates = salted_join(expiring, run_days, "day", spread_by="id")
    due = candidates.filter(is_due(validts, as_of, lead_days))
    due = due.select(
        "as_of", "id", matching_lead(validts, as_of, lead_days).alias("lead_days")
    )
    queued = usable_jobs(jobs).select("as_of", "id").distinct()
    return due.join(queued, ["as_of", "id"], "left_anti")


def stale_jobs(jobs: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return usable jobs whose subscriber snapshot differs from the stored row, with the reason."""
    snapshots = (
        usable_jobs(jobs)
        .select("job_no", "as_of", "id", *_comparison_columns(""))
        .distinct()
    )
    stored = subscribers.select("id", *_comparison_columns("stored_"))
    hot_keys = find_hot_keys(jobs, "id", derive=usable_jobs)
    reason_sql = """
        CASE WHEN stored_email IS NULL THEN 'deleted'
             WHEN email <> stored_email THEN 'email_changed'
             WHEN validts IS DISTINCT FROM stored_validts THEN 'expiry_changed'
             WHEN checked <> stored_checked OR valid <> stored_valid THEN 'verdict_changed'
        END AS reason
    """
    joined = salted_join(
        snapshots, stored, "id", "left", spread_by="job_no", hot=hot_keys
    )
    return joined.selectExpr("job_no", "as_of", "id", reason_sql).filter(
        F.isnotnull("reason")
    )


def _closing_events(audit_trail: DataFrame) -> DataFrame:
    return audit_trail.filter(F.col("seq") == CLOSING_SEQ)


def _comparison_columns(prefix: str) -> list[Column]:
    other_columns = (
        F.col(name).alias(prefix + name) for name in ("validts", "checked", "valid")
    )
    return [F.lower("email").alias(f"{prefix}email"), *other_columns]


def _with_run_day(tasks: DataFrame) -> DataFrame:
    return tasks.withColumn("run_day", utc_date(F.col("as_of")))
