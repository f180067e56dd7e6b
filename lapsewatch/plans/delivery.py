"""Send messages through the mail transport and store a receipt for every attempt.

A message with a 'sent' receipt is never resent. If a task fails after sending a message but before
storing its receipt, the message is sent again with the same idempotency key.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.statuses import was_sent
from lapsewatch.operators.outcomes import message_digest
from lapsewatch.operators.outside_calls import call_service
from lapsewatch.services import Message, Service
from lapsewatch.sources.scratch import materialize, stage, stage_and_count
from lapsewatch.sources.warehouse import Warehouse

MAX_RETRIES = 5

_KEY = ["as_of", "id"]
_CONTENT_COLUMNS = ["sender", "recipient", "body"]


def read_stored_messages(warehouse: Warehouse, as_of: int | None = None) -> DataFrame:
    """Read the batch and queue worker outboxes, deduplicated by run and subscriber.

    If a subscriber was queued more than once, for example before and after an email change, the
    latest job's message is kept. A job's message takes precedence over a batch run's. The other
    messages are recorded in ``warehouse.superseded_messages``.
    """
    messages = warehouse.outbox.read(as_of=as_of)
    if not warehouse.worker_outbox.exists():
        return messages
    run_filter = None if as_of is None else F.col("as_of") == as_of
    columns = messages.columns
    join_keys = [*_KEY, "message_digest"]
    sent_events = warehouse.job_trail.read(run_filter).filter("event = 'sent'")
    latest_jobs = sent_events.groupBy(*join_keys).agg(F.max("job_no").alias("job_no"))
    messages = messages.union(warehouse.worker_outbox.read(run_filter)).distinct()
    messages = messages.withColumn("message_digest", message_digest(*_CONTENT_COLUMNS))
    messages = stage(messages.join(latest_jobs, join_keys, "left"))

    latest_message = F.max(F.struct("job_no", *_CONTENT_COLUMNS)).alias("newest")
    deduplicated = stage(
        messages.groupBy(*_KEY).agg(latest_message).select(*_KEY, "newest.*")
    ).select(*columns)
    superseded = messages.join(deduplicated, columns, "left_anti")
    warehouse.superseded_messages.append_missing(superseded, columns, run_filter)
    return deduplicated


def record_receipts(receipts: DataFrame, as_of: int, warehouse: Warehouse) -> None:
    """Append the provider's receipts for one run to the warehouse, skipping duplicates."""
    run_filter = F.col("as_of") == as_of
    null_columns = dict.fromkeys(("delivery_id", "retry_no", "error"), F.lit(None))
    run_receipts = receipts.filter(run_filter).distinct().withColumns(null_columns)
    warehouse.receipts.append_missing(run_receipts, ["receipt_no"], within=run_filter)


def deliver_messages(
    outbox: DataFrame, as_of: int, transport: Service, warehouse: Warehouse
) -> DataFrame:
    """Try to send the run's undelivered messages once; return each attempt's ``as_of, id, status``."""
    run_filter = F.col("as_of") == as_of
    delivered = (
        _read_receipts(warehouse)
        .filter(run_filter & was_sent())
        .select(*_KEY)
        .distinct()
    )
    pending = outbox.filter(run_filter).join(delivered, _KEY, "left_anti")
    delivery_id = _attempt_delivery(
        pending.withColumn("attempt", F.lit(1)), transport, warehouse, retry=False
    )
    return (
        _read_receipts(warehouse)
        .filter(F.col("delivery_id") == delivery_id)
        .select(*_KEY, "status")
    )


def retry_deliveries(
    receipts: DataFrame,
    transport: Service,
    warehouse: Warehouse,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Retry every message that was attempted but never sent, up to ``max_retries`` times.

    Both ``receipts`` and the warehouse's receipts are considered. Retry counts are read from the
    warehouse, so an interrupted job resumes where it stopped. Messages that still fail go to the
    dead-letter table. Returns each retried message with its ``attempts`` and a status of 'sent'
    or 'dead'.
    """
    initial_attempts = (
        receipts.selectExpr("as_of", "subscriber_id AS id", "status")
        .unionByName(
            _read_receipts(warehouse)
            .filter(F.isnull("retry_no"))
            .select(*_KEY, "status")
        )
        .groupBy(*_KEY)
        .agg(F.bool_or(was_sent()).alias("sent"))
    )
    undelivered = initial_attempts.filter("NOT sent").drop("sent")
    undelivered = materialize(
        undelivered.join(read_stored_messages(warehouse), _KEY, "left")
    )

    for _ in range(max_retries):
        pending = (
            _with_retry_status(undelivered, warehouse)
            .filter(~F.col("sent") & (F.col("attempts") < max_retries))
            .withColumn("attempt", F.col("attempts") + 1)
        )
        if not _attempt_delivery(pending, transport, warehouse, retry=True):
            break

    retry_results = _with_retry_status(undelivered, warehouse)
    warehouse.dead_letters.write(retry_results.filter("NOT sent"))
    status_expr = "IF(sent, 'sent', 'dead') AS status"
    return retry_results.selectExpr(
        "as_of", "id AS subscriber_id", "attempts", status_expr
    )


def _read_receipts(warehouse: Warehouse) -> DataFrame:
    return warehouse.receipts.read().withColumnRenamed("subscriber_id", "id")


def _with_retry_status(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    retries = (
        _read_receipts(warehouse)
        .filter(F.isnotnull("retry_no"))
        .groupBy(*_KEY)
        .agg(F.max("retry_no").alias("attempts"), F.bool_or(was_sent()).alias("sent"))
    )
    return messages.join(retries, _KEY, "left").fillna({"attempts": 0, "sent": False})


def _attempt_delivery(
    pending: DataFrame, transport: Service, warehouse: Warehouse, retry: bool
) -> str | None:
    """Send messages and store their receipts; return the delivery id, or None if none are pending."""
    delivery_id = uuid.uuid4().hex

    def write_receipts(batch: DataFrame) -> DataFrame:
        warehouse.receipts.append(
            batch.selectExpr(
                "NULL AS receipt_no",
                "as_of",
                "id AS subscriber_id",
                "CASE WHEN accepted THEN 'sent' WHEN NOT accepted THEN 'failed' END AS status",
                "current_timestamp() AS attempted_at",
                f"'{delivery_id}' AS delivery_id",
                f"{'attempt' if retry else 'NULL'} AS retry_no",
                "error",
            )
        )
        return _read_receipts(warehouse).filter(F.col("delivery_id") == delivery_id)

    requests, request_count = stage_and_count(pending.select(*Message._fields))
    call_service(
        requests,
        request_count,
        _KEY,
        transport,
        lambda row: Message(**row),
        write_receipts,
    )
    return delivery_id if request_count else None
