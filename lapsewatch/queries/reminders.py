"""Queries for selecting subscribers, running reminder campaigns and delivering messages."""

from collections.abc import Sequence
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.expiry import DAY, LEAD_DAYS
from lapsewatch.operators import audience, outcomes
from lapsewatch.plans import campaign, delivery, mailing, queueing, validation
from lapsewatch.plans.campaign import Campaign
from lapsewatch.queries import DRY_RUN_AS_OF
from lapsewatch.services import (
    DRY_RUN_TRANSPORT,
    DRY_RUN_VALIDATOR,
    FLAKY_DRY_RUN_TRANSPORT,
    FLAKY_DRY_RUN_VALIDATOR,
    Service,
)
from lapsewatch.sources.readers import read_optional_feed, read_table
from lapsewatch.sources.tables import DELIVERY_RECEIPTS, EMAIL_VERDICTS, SUBSCRIBERS
from lapsewatch.sources.warehouse import Warehouse


def active_subscribers(
    spark: SparkSession, data_dir: str, *, as_of: int = DRY_RUN_AS_OF
) -> DataFrame:
    """Return subscribers whose subscription has not expired."""
    return audience.active_subscribers(read_table(spark, data_dir, SUBSCRIBERS), as_of)


def due_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    lead_days: Sequence[int] = LEAD_DAYS,
) -> DataFrame:
    """Return subscribers due for a reminder at ``as_of``, with the lead time in days."""
    return audience.due_subscribers(
        read_table(spark, data_dir, SUBSCRIBERS), as_of, lead_days
    )


def count_ready(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    lead_days: Sequence[int] = LEAD_DAYS,
) -> DataFrame:
    """Estimate the mailing size by counting due subscribers whose email is marked valid."""
    return audience.count_ready(
        read_table(spark, data_dir, SUBSCRIBERS), as_of, lead_days
    )


def needs_validation(
    spark: SparkSession, data_dir: str, *, as_of: int = DRY_RUN_AS_OF
) -> DataFrame:
    """Return the email addresses that require paid validation in this run."""
    return audience.count_valid_due_subscribers(
        due_subscribers(spark, data_dir, as_of=as_of)
    )


def page_due_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    limit: int = 100,
    offset: int = 20,
) -> DataFrame:
    """Return one page of due subscribers, ordered by id."""
    due = due_subscribers(spark, data_dir, as_of=as_of).drop("lead_days")
    return audience.paginate(due, limit, offset)


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    target_batches: int = 150,
    max_size: int = 2000,
) -> DataFrame:
    """Assign due subscribers to numbered batches within the bulk mail provider's size limit."""
    due = due_subscribers(spark, data_dir, as_of=as_of).select("id", "email")
    return audience.assign_batches(due, target_batches, max_size)


def validate_emails(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    validator: Service = DRY_RUN_VALIDATOR,
    output: str | None = None,
) -> DataFrame:
    """Run paid validation on due subscribers' unchecked emails and store the verdicts."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    candidates = audience.count_valid_due_subscribers(
        audience.due_subscribers(subscribers, as_of)
    )
    return validation.validate_emails(candidates, validator, Warehouse(spark, output))


def resolve_outcomes(
    spark: SparkSession, data_dir: str, *, as_of: int = DRY_RUN_AS_OF
) -> DataFrame:
    """Determine which due subscribers can be emailed, based on existing verdicts."""
    return _known_outcomes(spark, data_dir, as_of).select(
        "id", "lead_days", "charged", "sendable"
    )


def render_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    sender: str = outcomes.SENDER,
    template: str = outcomes.TEMPLATE,
) -> DataFrame:
    """Preview the messages that can be sent without further email validation."""
    return outcomes.render_messages(
        _known_outcomes(spark, data_dir, as_of), sender, template
    )


def run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    unit_cost: int = outcomes.UNIT_COST,
) -> DataFrame:
    """Return a run's job count, message count and spend, based on existing verdicts."""
    return outcomes.run_summary(_known_outcomes(spark, data_dir, as_of), unit_cost)


def audit_log(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    validator: Service = DRY_RUN_VALIDATOR,
    output: str | None = None,
) -> DataFrame:
    """Write and return the audit events for each job in a run."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    warehouse = Warehouse(spark, output)
    run_outcomes = campaign.resolve_run_outcomes(
        subscribers, as_of, Campaign(validator), warehouse
    )
    return campaign.write_audit_and_summary(
        run_outcomes, as_of, Campaign(validator), warehouse
    ).drop("as_of")


def run_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    lead_days: Sequence[int] = LEAD_DAYS,
    validator: Service = DRY_RUN_VALIDATOR,
    sender: str = outcomes.SENDER,
    template: str = outcomes.TEMPLATE,
    output: str | None = None,
) -> DataFrame:
    """Run one day's reminder campaign as a batch job and return its outbox."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    settings = Campaign(validator, lead_days, sender, template)
    return campaign.run_campaign(
        subscribers, as_of, settings, Warehouse(spark, output)
    ).outbox


def daily_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    days: int = 4,
    lead_days: Sequence[int] = LEAD_DAYS,
    validator: Service = DRY_RUN_VALIDATOR,
    sender: str = outcomes.SENDER,
    template: str = outcomes.TEMPLATE,
    output: str | None = None,
) -> DataFrame:
    """Run campaigns for consecutive days and report daily and cumulative spend."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    settings = Campaign(validator, lead_days, sender, template)
    return campaign.daily_campaigns(
        subscribers, as_of, days, settings, Warehouse(spark, output)
    )


def resume_campaign(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    lead_days: Sequence[int] = LEAD_DAYS,
    validator: Service = DRY_RUN_VALIDATOR,
    sender: str = outcomes.SENDER,
    template: str = outcomes.TEMPLATE,
    output: str | None = None,
) -> DataFrame:
    """Resume an interrupted run, reusing its verdicts and skipping subscribers already emailed."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    feeds = [
        read_optional_feed(spark, data_dir, f)
        for f in (EMAIL_VERDICTS, DELIVERY_RECEIPTS)
    ]
    settings = Campaign(validator, lead_days, sender, template)
    return campaign.resume_campaign(
        subscribers, *feeds, as_of, settings, Warehouse(spark, output)
    )


def enqueue_due_jobs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    lead_days: Sequence[int] = LEAD_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Enqueue one JSON job per due subscriber and return the run's jobs."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    jobs = queueing.enqueue_due_jobs(
        subscribers, as_of, Warehouse(spark, output), lead_days
    )
    return jobs.select("as_of", "id", "payload")


def send_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    lead_days: Sequence[int] = LEAD_DAYS,
    validator: Service = DRY_RUN_VALIDATOR,
    sender: str = outcomes.SENDER,
    template: str = outcomes.TEMPLATE,
    output: str | None = None,
) -> DataFrame:
    """Run the daily mailing through the job queue and report its progress and spend."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    settings = Campaign(validator, lead_days, sender, template)
    report = mailing.send_and_report(
        subscribers, as_of, settings, Warehouse(spark, output)
    )
    return report.drop("spent_total")


def mailing_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    start_days: Sequence[int] = (0, 0, 1, 2, 2),
    lead_days: Sequence[int] = LEAD_DAYS,
    validator: Service | None = None,
    sender: str = outcomes.SENDER,
    template: str = outcomes.TEMPLATE,
    output: str | None = None,
) -> DataFrame:
    """Run the queued mailing repeatedly and report progress and cumulative spend per attempt.

    ``start_days`` holds each attempt's offset in days from ``as_of``. A repeated offset resumes
    that day's run. If no validator is given, a stub simulates an outage by timing out on a quarter
    of the addresses during the first attempt.
    """
    stub_validators = chain([FLAKY_DRY_RUN_VALIDATOR], repeat(DRY_RUN_VALIDATOR))
    attempts = [
        (
            as_of + day * DAY,
            Campaign(validator or stub_validator, lead_days, sender, template),
        )
        for day, stub_validator in zip(start_days, stub_validators)
    ]
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    return mailing.mailing_ledger(
        subscribers, attempts, Warehouse(spark, output)
    ).select(
        "start_no",
        "as_of",
        "jobs",
        "handled",
        "sent",
        "spent",
        "finished",
        "spent_total",
    )


def deliver_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    validator: Service = DRY_RUN_VALIDATOR,
    transport: Service = DRY_RUN_TRANSPORT,
    output: str | None = None,
) -> DataFrame:
    """Send a run's undelivered messages through the mail transport and return the new receipts.

    Uses the run's messages stored in ``output``, generating them first if none exist.
    """
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    warehouse = Warehouse(spark, output)
    receipts = read_optional_feed(spark, data_dir, DELIVERY_RECEIPTS)
    outbox = delivery.read_stored_messages(warehouse, as_of)
    if not warehouse.outbox.exists(as_of=as_of) and outbox.isEmpty():
        run_outcomes = campaign.resolve_run_outcomes(
            subscribers, as_of, Campaign(validator), warehouse
        )
        outbox = campaign.write_outbox(
            outcomes.render_messages(run_outcomes), as_of, warehouse
        )
    delivery.record_receipts(receipts, as_of, warehouse)
    return delivery.deliver_messages(outbox, as_of, transport, warehouse)


def retry_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    transport: Service = FLAKY_DRY_RUN_TRANSPORT,
    max_retries: int = delivery.MAX_RETRIES,
    output: str | None = None,
) -> DataFrame:
    """Retry undelivered messages until each is sent or dead-lettered."""
    receipts = read_optional_feed(spark, data_dir, DELIVERY_RECEIPTS)
    return delivery.retry_deliveries(
        receipts, transport, Warehouse(spark, output), max_retries
    )


def _known_outcomes(spark: SparkSession, data_dir: str, as_of: int) -> DataFrame:
    due = outcomes.prepend_as_of(due_subscribers(spark, data_dir, as_of=as_of), as_of)
    verdicts = outcomes.latest_verdicts(read_table(spark, data_dir, EMAIL_VERDICTS))
    return outcomes.resolve_outcomes(due, verdicts)
