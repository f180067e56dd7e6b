"""Run the daily mailing through the job queue."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.expiry import DAY
from lapsewatch.operators.audience import due_subscribers
from lapsewatch.operators.jobs import progress_columns
from lapsewatch.operators.outcomes import prepend_as_of
from lapsewatch.plans.campaign import (
    Campaign,
    write_audit_and_summary,
    write_back_verdicts,
)
from lapsewatch.plans.queueing import enqueue_due_jobs
from lapsewatch.sources.scratch import stage_with_metrics
from lapsewatch.sources.tables import SUBSCRIBERS
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.worker import QueueWorker

_REPORT_METRICS = ("jobs", "handled", "sent", "spent", "spent_total")


def send_and_report(
    subscribers: DataFrame, as_of: int, campaign: Campaign, warehouse: Warehouse
) -> DataFrame:
    """Enqueue due subscribers, drain the queue, persist the results and return a one-row report.

    A job counts as handled once it has an outcome. If the validator gives no response for its
    email, the job stays pending, the run is not ``finished`` and the next invocation retries it.
    Verdicts, audit log and summary are stored for this run and for any earlier run whose pending
    jobs have since been resolved. ``spent_total`` is the recorded spend across all runs.

    ``subscribers`` is scanned once to find due subscribers and once to publish it with their
    verdicts. The write is skipped if it is already the published table and no row can get a verdict.
    """
    due, (unchecked_count,) = stage_with_metrics(
        due_subscribers(subscribers, as_of, campaign.lead_days).select(
            *subscribers.columns
        ),
        F.count_if(~F.col("checked")),
    )
    queued = enqueue_due_jobs(due, as_of, warehouse, campaign.lead_days)
    worker = QueueWorker(warehouse.queue.path, campaign, warehouse)
    worker.work_off()

    stale_runs = _find_stale_runs(worker, as_of)
    run_times = [*stale_runs, as_of]
    if stale_runs or unchecked_count or not _is_published(subscribers, warehouse):
        outcomes = worker.outcomes.read(F.col("as_of").isin(run_times))
        candidates = subscribers if stale_runs else due
        write_back_verdicts(
            subscribers, outcomes, run_times, campaign, warehouse, candidates=candidates
        )
    for run_time in run_times:
        write_audit_and_summary(
            _deduplicate_charges(worker, run_time), run_time, campaign, warehouse
        )

    summaries = warehouse.run_summaries
    metric_dfs = (
        queued.selectExpr("1L AS jobs"),
        summaries.read(as_of=as_of),
        summaries.read().selectExpr("spent AS spent_total"),
    )
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    sum_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in _REPORT_METRICS)
    return prepend_as_of(metrics.selectExpr(*sum_exprs), as_of).select(
        "*", *progress_columns()
    )


def mailing_ledger(
    subscribers: DataFrame,
    invocations: Sequence[tuple[int, Campaign]],
    warehouse: Warehouse,
) -> DataFrame:
    """Run the mailing per ``(as_of, campaign)`` pair and return each report with its ``start_no``.

    Invocations with the same ``as_of`` resume the same run.
    """
    if not invocations:
        raise ValueError("a ledger needs at least one start")
    reports = []
    for start_no, (as_of, campaign) in enumerate(invocations, 1):
        report = send_and_report(subscribers, as_of, campaign, warehouse)
        reports.append(report.select(F.lit(start_no).alias("start_no"), "*"))
        subscribers = warehouse.table(SUBSCRIBERS).read()
    return reduce(DataFrame.union, reports)


def _is_published(subscribers: DataFrame, warehouse: Warehouse) -> bool:
    """Return whether ``subscribers`` is an unmodified read of the current warehouse table version."""
    table = warehouse.table(SUBSCRIBERS)
    # A warehouse read ends in a projection, which a direct read of the same directory lacks.
    plans = subscribers, subscribers.select("*")
    return table.exists() and any(map(table.read().sameSemantics, plans))


def _find_stale_runs(worker: QueueWorker, as_of: int) -> list[int]:
    """Return the other runs whose stored summary lags behind the worker's totals.

    Both tables have one row per run, so the result is safe to collect.
    """
    other_totals = worker.totals.read(F.col("as_of") != as_of)
    stale_runs = other_totals.join(
        worker.warehouse.run_summaries.read(), ["as_of", "handled"], "left_anti"
    )
    return [row.as_of for row in stale_runs.collect()]


def _deduplicate_charges(worker: QueueWorker, as_of: int) -> DataFrame:
    """Return a run's outcomes with ``charged`` cleared for verdicts charged to an earlier reminder.

    A subscriber whose job stays pending is still unchecked when their next reminder is enqueued.
    Both jobs then get the same verdict, which must be charged only once.
    """
    lookback_start = as_of - max(worker.campaign.lead_days) * DAY
    prior_outcomes = worker.outcomes.read(
        F.col("as_of").between(lookback_start, as_of - 1)
    )
    charged_emails = (
        prior_outcomes.filter("charged").selectExpr("email", "true AS paid").distinct()
    )
    outcomes = worker.outcomes.read(F.col("as_of") == as_of).join(
        charged_emails, "email", "left"
    )
    return outcomes.withColumn("charged", F.expr("charged AND paid IS NULL"))
