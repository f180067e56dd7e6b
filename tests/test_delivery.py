"""Tests that message delivery is idempotent and records a receipt for every attempt."""

from collections import Counter

import pytest

from lapsewatch.plans import delivery
from lapsewatch.queries import DRY_RUN_AS_OF as NOW
from lapsewatch.queries import reminders, streams
from lapsewatch.queries import reminders_sql as sql
from lapsewatch.services import Message, Service, ServiceError, accept_half_of_attempts
from lapsewatch.sources.stores import AppendOnlyTable
from lapsewatch.sources.tables import DELIVERY_RECEIPTS, JOB_QUEUE
from lapsewatch.sources.warehouse import MESSAGE_SCHEMA
from tests import awkward_rows
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    make_df,
    run_sql,
    write_tables,
)


def test_delivery_rerun_sends_nothing(spark, awkward_dir, warehouse, calls):
    transport = calls.service(
        lambda message: message.idempotency_key == (NOW, message.id)
    )
    options = {"transport": transport, "output": warehouse.root}
    first = reminders.deliver_messages(spark, awkward_dir, **options)
    second = reminders.deliver_messages(spark, awkward_dir, **options)

    assert_matches_sql(first, awkward_dir, sql.DELIVER_MESSAGES_SQL)
    assert second.collect() == []
    attempted_ids = {row.id for row in first.collect()}
    messages = run_sql(awkward_dir, sql.RUN_CAMPAIGN_SQL)
    assert to_multiset(calls.arguments()) == to_multiset(
        (*m, 1) for m in messages if m[1] in attempted_ids
    )
    prior_receipts = {
        row for row in awkward_rows.TABLES[DELIVERY_RECEIPTS] if row[1] == NOW
    }
    assert warehouse.receipts.read().count() == len(prior_receipts) + len(attempted_ids)


def test_rejected_and_errored_messages_are_retried_with_original_content(
    spark, warehouse, calls
):
    def flaky_transport(message):
        if message.id == 2:
            raise ConnectionError("provider is down")
        return message.id == 0

    messages = [(NOW, n, "from@x", f"{n}@x", f"text {n}") for n in range(3)]
    outbox = warehouse.outbox.write(
        spark.createDataFrame(messages, MESSAGE_SCHEMA), as_of=NOW
    )
    receipts = delivery.deliver_messages(
        outbox, NOW, Service(flaky_transport), warehouse
    )
    assert to_multiset(receipts) == to_multiset(
        [(NOW, 0, "sent"), (NOW, 1, "failed"), (NOW, 2, None)]
    )

    transport = calls.service(lambda message: message.id == 2)
    empty_receipts = make_df(spark, DELIVERY_RECEIPTS, [])
    retry_results = delivery.retry_deliveries(
        empty_receipts, transport, warehouse, max_retries=2
    )
    assert to_multiset(retry_results) == to_multiset(
        [(NOW, 1, 2, "dead"), (NOW, 2, 1, "sent")]
    )
    assert to_multiset(calls.arguments()) == to_multiset(
        [(*messages[1], 1), (*messages[1], 2), (*messages[2], 1)]
    )
    assert to_multiset(warehouse.dead_letters.read()) == to_multiset(
        [(*messages[1], 2)]
    )


def test_retries_resume_after_crash(spark, awkward_dir, warehouse, calls, monkeypatch):
    original_append = AppendOnlyTable.append
    append_calls = []

    def crash_after_second_append(table, rows):
        original_append(table, rows)
        append_calls.append(table)
        if len(append_calls) == 2:
            raise SimulatedCrash

    options = {
        "transport": calls.service(accept_half_of_attempts),
        "output": warehouse.root,
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(AppendOnlyTable, "append", crash_after_second_append)
        reminders.retry_deliveries(spark, awkward_dir, **options)
    retry_results = reminders.retry_deliveries(spark, awkward_dir, **options)

    assert_matches_sql(retry_results, awkward_dir, sql.RETRY_DELIVERIES_SQL)
    attempt_counts = Counter(
        Message(*call).idempotency_key for call in calls.arguments()
    )
    assert attempt_counts == {
        (row.as_of, row.subscriber_id): row.attempts for row in retry_results.collect()
    }
    assert warehouse.receipts.read().count() == attempt_counts.total()
    dead_letters = retry_results.filter("status = 'dead'").select(
        "as_of", "subscriber_id"
    )
    assert dead_letters.count() and to_multiset(
        warehouse.dead_letters.read().select("as_of", "id")
    ) == to_multiset(dead_letters)


def test_transport_error_preserves_receipts(spark, warehouse, calls):
    def fail_on_one(message):
        if message.id == 20:
            raise RuntimeError("transport broke down")
        return True

    messages = [(NOW, n, "from@x", f"{n}@x", "text") for n in range(60)]
    outbox = warehouse.outbox.write(
        spark.createDataFrame(messages, MESSAGE_SCHEMA), as_of=NOW
    )
    with pytest.raises(ServiceError, match="broke down"):
        transport = calls.service(fail_on_one, concurrency=4)
        delivery.deliver_messages(outbox, NOW, transport, warehouse)
    delivery.deliver_messages(outbox, NOW, calls.service(lambda _: True), warehouse)

    assert sorted(call[1] for call in calls.arguments()) == sorted([*range(60), 20])
    assert warehouse.receipts.read().count() == 61


def test_latest_job_determines_recipient(spark, tmp_path, warehouse):
    queued = [(1, "old@x"), (1, "new@x"), (2, "back@x"), (2, "gone@x"), (2, "back@x")]
    jobs = [
        (
            job_no,
            NOW,
            0,
            awkward_rows.payload((subscriber_id, "ann", NOW, True, True, True, email)),
        )
        for job_no, (subscriber_id, email) in enumerate(queued, 1)
    ]
    data_dir = write_tables(tmp_path / "in", {JOB_QUEUE: jobs})
    streams.stream_reminders(spark, data_dir, output=warehouse.root)
    for _ in range(2):
        latest_messages = delivery.read_stored_messages(warehouse, NOW)
    assert to_multiset(latest_messages.select("id", "recipient")) == to_multiset(
        [(1, "new@x"), (2, "back@x")]
    )
    superseded = warehouse.superseded_messages.read().select("job_no", "recipient")
    assert to_multiset(superseded) == to_multiset([(1, "old@x"), (4, "gone@x")])
