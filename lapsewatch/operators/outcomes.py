"""Derive run outcomes from email validation verdicts: messages, charges and the audit log."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default reminder sender and template, and the cost of one email validation.
SENDER = "info@website.com"
TEMPLATE = "%s, your subscription is expiring soon"
UNIT_COST = 1

# Sequence number of a job's closing event.
CLOSING_SEQ = 5


def latest_verdicts(email_verdicts: DataFrame) -> DataFrame:
    """Return each subscriber's latest verdict as ``id, verdict, verdict_no``. Supports streaming.

    Null verdicts are ignored. Ties on ``answered_at`` resolve to the last verdict received.
    """
    latest = F.max(F.struct("answered_at", "verdict_no", "verdict")).alias("newest")
    return (
        email_verdicts.filter(F.isnotnull("verdict"))
        .groupBy(F.col("subscriber_id").alias("id"))
        .agg(latest)
        .select("id", "newest.verdict", "newest.verdict_no")
    )


def apply_verdicts(
    subscribers: DataFrame, verdicts: DataFrame, on: str = "id"
) -> DataFrame:
    """Update ``valid`` and set ``checked`` for subscribers with a verdict (one per ``on`` key)."""
    updates = {
        "checked": F.col("checked") | F.isnotnull("verdict"),
        "valid": F.coalesce("verdict", "valid"),
    }
    joined = subscribers.join(verdicts.select(on, "verdict"), on, "left")
    return joined.withColumns(updates).select(*subscribers.columns)


def resolve_outcomes(
    due_subscribers: DataFrame, verdicts: DataFrame, on: str = "id"
) -> DataFrame:
    """Add ``charged`` and ``sendable`` columns. Expects at most one verdict per ``on`` key."""
    return apply_send_rules(
        due_subscribers.join(verdicts.select(on, "verdict"), on, "left")
    )


def apply_send_rules(jobs: DataFrame) -> DataFrame:
    """Replace each job's nullable ``verdict`` with ``charged`` and ``sendable`` flags.

    A checked address uses its stored ``valid`` flag at no cost. An unchecked one uses the verdict
    and is charged regardless of the result; with no verdict, it is neither sendable nor charged.
    """
    return jobs.withColumns(
        {
            "charged": F.expr("NOT checked AND verdict IS NOT NULL"),
            "sendable": F.expr("IF(checked, valid, verdict IS TRUE)"),
        }
    ).drop("verdict")


def render_messages(
    outcomes: DataFrame, sender: str = SENDER, template: str = TEMPLATE
) -> DataFrame:
    """Render one message per sendable outcome, substituting the username for ``%s``."""
    return outcomes.filter("sendable").select(
        "as_of", "id", *message_columns(sender, template)
    )


def message_columns(sender: str = SENDER, template: str = TEMPLATE) -> list[Column]:
    """Return the ``sender``, ``recipient`` and ``body`` columns of a subscriber's message."""
    body = F.format_string(template, "username").alias("body")
    return [F.lit(sender).alias("sender"), F.col("email").alias("recipient"), body]


def message_digest(
    sender: Column | str, recipient: Column | str, body: Column | str
) -> Column:
    """Return a hash that distinguishes messages for the same subscriber and run."""
    return F.xxhash64(sender, recipient, body)


def job_events_sql(closing_event_sql: str = "IF(sendable, 'sent', 'skipped')") -> str:
    """Build SQL to explode an outcome into ``seq, event`` rows. Events that didn't occur are null."""
    return f"""inline(array(
        named_struct('seq', 1, 'event', 'processing'),
        named_struct('seq', 2, 'event', IF(charged, 'checked', NULL)),
        named_struct('seq', 3, 'event', IF(charged, 'verdict_stored', NULL)),
        named_struct('seq', 4, 'event', IF(charged, 'charged', NULL)),
        named_struct('seq', {CLOSING_SEQ}, 'event', {closing_event_sql})))"""


def audit_log(outcomes: DataFrame, as_of: int) -> DataFrame:
    """Build a run's audit log: five events per job charged for validation, otherwise two."""
    events = outcomes.selectExpr("as_of", "id", job_events_sql()).filter(
        F.isnotnull("event")
    )
    return events.withColumn(
        "logged_at", F.lit(f"{run_timestamp(as_of):%d.%m.%Y %H:%M:%S}")
    )


def logged_totals(events: DataFrame, unit_cost: int = UNIT_COST) -> DataFrame:
    """Aggregate an audit log into one row of ``handled``, ``sent`` and ``spent`` totals."""
    return events.selectExpr(
        f"count_if(seq = {CLOSING_SEQ}) AS handled",
        "count_if(event = 'sent') AS sent",
        f"count_if(event = 'charged') * {unit_cost:d} AS spent",
    )


def run_timestamp(as_of: int) -> datetime:
    """Convert a run's ``as_of`` epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(as_of, timezone.utc)


def run_totals(unit_cost: int = UNIT_COST) -> list[Column]:
    """Return outcome aggregates: ``handled`` (including skipped jobs), ``sent`` and ``spent``."""
    return [
        F.count("id").alias("handled"),
        F.count_if("sendable").alias("sent"),
        (F.count_if("charged") * unit_cost).alias("spent"),
    ]


def run_summary(outcomes: DataFrame, unit_cost: int = UNIT_COST) -> DataFrame:
    """Aggregate ``outcomes`` into one row of totals, all zero for empty input."""
    return outcomes.agg(*run_totals(unit_cost))


def cumulative_spend(run_summaries: DataFrame, order_by: str = "as_of") -> DataFrame:
    """Add ``spent_total``, the running total of ``spent``. Expects one row per run."""
    window = Window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return run_summaries.withColumn("spent_total", F.sum("spent").over(window))


def prepend_as_of(rows: DataFrame, as_of: int) -> DataFrame:
    """Add the run's ``as_of`` timestamp as the first column."""
    return rows.select(F.lit(as_of).cast("bigint").alias("as_of"), "*")
