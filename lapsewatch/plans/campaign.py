"""Batch jobs that run reminder campaigns, from the subscriber table to the outbox."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.expiry import DAY, LEAD_DAYS, is_due
from lapsewatch.functions.statuses import was_sent
from lapsewatch.operators.audience import due_subscribers, count_valid_due_subscribers
from lapsewatch.operators.outcomes import (
    CLOSING_SEQ,
    SENDER,
    TEMPLATE,
    UNIT_COST,
    apply_verdicts,
    audit_log,
    cumulative_spend,
    latest_verdicts,
    logged_totals,
    message_columns,
    render_messages,
    resolve_outcomes,
    run_timestamp,
    run_summary,
    prepend_as_of,
)
from lapsewatch.plans.validation import get_or_fetch_verdicts
from lapsewatch.services import Service
from lapsewatch.session import run_concurrently
from lapsewatch.sources.scratch import materialize, stage
from lapsewatch.sources.tables import SUBSCRIBERS
from lapsewatch.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Campaign:
    """Configuration shared by all runs of a reminder campaign."""

    validator: Service
    lead_days: Sequence[int] = LEAD_DAYS
    sender: str = SENDER
    template: str = TEMPLATE
    unit_cost: int = UNIT_COST

    def messages(self, outcomes: DataFrame) -> DataFrame:
        """Render this campaign's message for each sendable outcome."""
        return render_messages(outcomes, self.sender, self.template)

    def message_columns(self) -> list[Column]:
        """Return the sender, recipient and body columns of this campaign's message."""
        return message_columns(self.sender, self.template)


class RunResult(NamedTuple):
    """A run's persisted outputs, plus a ``summary`` of the current attempt only."""

    outbox: DataFrame
    audit_log: DataFrame
    summary: DataFrame
    subscribers: DataFrame


def resolve_run_outcomes(
    subscribers: DataFrame, as_of: int, campaign: Campaign, warehouse: Warehouse
) -> DataFrame:
    """Return each due subscriber's outcome, fetching paid verdicts for the unchecked ones."""
    due = stage(
        prepend_as_of(due_subscribers(subscribers, as_of, campaign.lead_days), as_of)
    )
    verdicts = get_or_fetch_verdicts(
        count_valid_due_subscribers(due), campaign.validator, warehouse
    )
    return resolve_outcomes(due, verdicts, on="email")


def write_outbox(messages: DataFrame, as_of: int, warehouse: Warehouse) -> DataFrame:
    """Overwrite a run's outbox partition, even if ``messages`` is empty, and return the stored rows."""
    return warehouse.outbox.write(messages, as_of=as_of)


def write_audit_and_summary(
    outcomes: DataFrame, as_of: int, campaign: Campaign, warehouse: Warehouse
) -> DataFrame:
    """Overwrite a run's audit log and summary, and return the stored log.

    Recorded spend is preserved: validations paid for by earlier attempts of the run remain in
    both, even if their subscribers are now checked or no longer due.
    """
    log_table = warehouse.audit_log
    events = audit_log(outcomes, as_of)
    if log_table.exists(as_of=as_of):
        prior_charges = log_table.read(~F.col("seq").isin(1, CLOSING_SEQ), as_of=as_of)
        events = events.unionByName(prior_charges).distinct()
    stored_log = log_table.write(
        events, run_day=run_timestamp(as_of).date(), as_of=as_of
    )
    summary = prepend_as_of(logged_totals(stored_log, campaign.unit_cost), as_of)
    warehouse.run_summaries.write(summary, as_of=as_of)
    return stored_log


def write_back_verdicts(
    subscribers: DataFrame,
    outcomes: DataFrame,
    run_times: Sequence[int],
    campaign: Campaign,
    warehouse: Warehouse,
    label: str = "",
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Publish the subscriber table updated with the verdicts charged to the runs at ``run_times``.

    Only unchecked due subscribers can change. The rest of the table is copied without a shuffle.
    ``candidates`` is a staged subset of the table containing every subscriber due at
    ``run_times``. Passing it avoids a second table scan.
    """
    candidates = subscribers if candidates is None else candidates
    verdicts = (
        outcomes.filter("charged").selectExpr("email", "sendable AS verdict").distinct()
    )
    due_in_any_run = reduce(
        or_,
        (is_due(F.col("validts"), as_of, campaign.lead_days) for as_of in run_times),
    )
    may_change = due_in_any_run.eqNullSafe(True) & ~F.col("checked")
    changed = apply_verdicts(candidates.filter(may_change), verdicts, on="email")
    updated = subscribers.filter(~may_change).unionByName(changed)
    return warehouse.table(SUBSCRIBERS).write(updated, label=label)


def run_campaign(
    subscribers: DataFrame, as_of: int, campaign: Campaign, warehouse: Warehouse
) -> RunResult:
    """Run one day's reminders and write the outbox, audit log, summary and updated subscribers.

    The subscriber table is written last and marks the run as complete. Retrying an incomplete run
    reuses its stored verdicts and produces the same outputs. Rerunning on the updated subscribers
    produces the same outbox and reports zero spend, leaving the recorded spend unchanged.
    """
    outcomes = materialize(
        resolve_run_outcomes(subscribers, as_of, campaign, warehouse)
    )
    outbox, log = run_concurrently(
        warehouse.spark,
        lambda: write_outbox(campaign.messages(outcomes), as_of, warehouse),
        lambda: write_audit_and_summary(outcomes, as_of, campaign, warehouse),
    )
    summary = prepend_as_of(run_summary(outcomes, campaign.unit_cost), as_of)
    updated = write_back_verdicts(
        subscribers, outcomes, [as_of], campaign, warehouse, _run_label(as_of)
    )
    return RunResult(outbox, log, summary, updated)


def daily_campaigns(
    subscribers: DataFrame,
    first_as_of: int,
    num_days: int,
    campaign: Campaign,
    warehouse: Warehouse,
) -> DataFrame:
    """Run the campaign on consecutive days and return the run summaries.

    Each run reads the subscriber table written by the previous one. Runs already marked complete
    in the warehouse are skipped.
    """
    table = warehouse.table(SUBSCRIBERS)
    run_times = [first_as_of + day * DAY for day in range(num_days)]
    for as_of in run_times:
        if not (
            table.has(_run_label(as_of)) and warehouse.run_summaries.exists(as_of=as_of)
        ):
            run_campaign(subscribers, as_of, campaign, warehouse)
        subscribers = table.read()
    return cumulative_spend(warehouse.run_summaries.read()).filter(
        F.col("as_of").isin(run_times)
    )


def resume_campaign(
    subscribers: DataFrame,
    email_verdicts: DataFrame,
    receipts: DataFrame,
    as_of: int,
    campaign: Campaign,
    warehouse: Warehouse,
) -> DataFrame:
    """Resume an interrupted run from its existing verdicts and receipts.

    Overwrites the run's outbox with the unsent messages. Returns, per due subscriber, the
    ``verdict``, its source ('stored', 'bought' or 'new') and the resulting ``action``.
    """
    due = prepend_as_of(due_subscribers(subscribers, as_of, campaign.lead_days), as_of)
    paid_verdicts = latest_verdicts(email_verdicts).selectExpr(
        "id", "verdict AS bought"
    )
    receipts = receipts.unionByName(warehouse.receipts.read(), allowMissingColumns=True)
    sent = receipts.filter((F.col("as_of") == as_of) & was_sent())
    sent = sent.selectExpr("subscriber_id AS id", "true AS delivered").distinct()
    source_expr = "CASE WHEN checked THEN 'stored' WHEN bought IS NULL THEN 'new' ELSE 'bought' END"
    run_state = due.join(paid_verdicts, "id", "left").join(sent, "id", "left")
    run_state = materialize(run_state.withColumn("verdict_source", F.expr(source_expr)))

    verdicts = get_or_fetch_verdicts(
        run_state.filter("verdict_source = 'new'"), campaign.validator, warehouse
    )
    action_expr = "CASE WHEN delivered THEN 'already_sent' WHEN verdict THEN 'send' ELSE 'skip' END"
    resolved = (
        run_state.join(verdicts, "email", "left")
        .withColumn("verdict", F.expr("IF(checked, valid, coalesce(bought, verdict))"))
        .withColumn("action", F.expr(action_expr))
    )
    outcomes = resolved.withColumn("sendable", F.col("action") == "send")
    write_outbox(campaign.messages(outcomes), as_of, warehouse)
    return resolved.select("id", "verdict", "verdict_source", "action")


def _run_label(as_of: int) -> str:
    return f"run-{as_of}"
