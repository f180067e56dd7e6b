"""Tests for the queued mailing's stored outputs and its read and shuffle volume.

All names, addresses and payloads, including the corrupt ones, are synthetic test data.
"""

import json
import random

import pytest

from lapsewatch.functions.expiry import DAY
from lapsewatch.plans.campaign import Campaign, write_audit_and_summary
from lapsewatch.plans.mailing import mailing_ledger, send_and_report
from lapsewatch.queries import DRY_RUN_AS_OF as NOW
from lapsewatch.queries import reminders
from lapsewatch.services import Service
from lapsewatch.sources.readers import read_table
from lapsewatch.sources.scratch import stage
from lapsewatch.sources.tables import JOB_QUEUE, SUBSCRIBERS
from lapsewatch.streaming.worker import QueueWorker
from tests.awkward_rows import payload
from tests.support import add_file, to_multiset, make_df, settings, write_tables
from tests.test_batch_cost import event_log
from tests.test_streams import unreachable

ACCEPT_ALL_CAMPAIGN = Campaign(Service(lambda email: True))
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_subscriber(row_id, validts=NOW + 1, checked=False, email="{}@x"):
    return (
        row_id,
        f"name{row_id}",
        validts,
        False,
        checked,
        False,
        email and email.format(row_id),
    )


def accepted(row):
    return *row[:4], True, True, row[6]


def sum_task_metric(log, group, name):
    events = map(json.loads, log.read_text().splitlines())
    return sum(
        event["Task Metrics"][group][name]
        for event in events
        if "Task Metrics" in event
    )


def rows_read(log):
    return sum_task_metric(log, "Input Metrics", "Records Read")


def rows_shuffled(log):
    return sum_task_metric(log, "Shuffle Write Metrics", "Shuffle Records Written")


def test_first_run_scans_table_twice_and_rerun_once(spark, warehouse, tmp_path):
    rows = [make_subscriber(n, NOW + n + (n % 1000 - 500) * DAY) for n in range(10_000)]
    data_dir = write_tables(tmp_path / "input", {SUBSCRIBERS: rows})
    updated = [accepted(row) if row[0] % 1000 in (500, 502) else row for row in rows]
    for expected_scans in (2, 1):
        with event_log(spark, tmp_path / f"log-{expected_scans}") as log:
            report = reminders.send_and_report(
                spark,
                data_dir,
                validator=ACCEPT_ALL_CAMPAIGN.validator,
                output=warehouse.root,
            )
        assert rows_read(log) // len(rows) == expected_scans
        assert report.first() == (NOW, 20, 20, 20, 20, 100, True)
        assert to_multiset(warehouse.table(SUBSCRIBERS).read()) == to_multiset(updated)
    assert warehouse.table(SUBSCRIBERS).superseded() == []


def test_write_audit_and_summary_computes_outcomes_once(spark, warehouse, tmp_path):
    jobs = spark.range(1000).selectExpr(
        f"{NOW}L as_of", "id", "id < 10 charged", "true sendable"
    )
    outcomes = stage(jobs).repartition("id")
    with event_log(spark, tmp_path / "log") as log:
        write_audit_and_summary(outcomes, NOW, ACCEPT_ALL_CAMPAIGN, warehouse)
    assert rows_shuffled(log) // 1000 == 1
    assert to_multiset(warehouse.run_summaries.read()) == to_multiset(
        [(NOW, 1000, 1000, 10)]
    )


def test_changed_input_is_published_without_new_verdicts(spark, warehouse):
    table = warehouse.table(SUBSCRIBERS)
    rows = [make_subscriber(n, validts=None) for n in range(3)]
    first_version = table.write(make_df(spark, SUBSCRIBERS, rows))
    send_and_report(first_version.filter("id > 0"), NOW, ACCEPT_ALL_CAMPAIGN, warehouse)
    assert to_multiset(table.read()) == to_multiset(rows[1:])
    send_and_report(first_version, NOW, ACCEPT_ALL_CAMPAIGN, warehouse)
    assert to_multiset(table.read()) == to_multiset(rows)
    report = send_and_report(
        make_df(spark, SUBSCRIBERS, []), NOW, ACCEPT_ALL_CAMPAIGN, warehouse
    )
    assert report.first() == (NOW, 0, 0, 0, 0, 0, 100, True) and table.read().isEmpty()


def test_late_verdict_updates_subscriber_no_longer_due(spark, warehouse):
    runs = [(NOW, Campaign(Service(unreachable))), (NOW + DAY, ACCEPT_ALL_CAMPAIGN)]
    ledger = mailing_ledger(
        make_df(spark, SUBSCRIBERS, [make_subscriber(1)]), runs, warehouse
    )
    assert to_multiset(ledger.select("jobs", "handled", "spent_total")) == to_multiset(
        [(1, 0, 0), (0, 0, 1)]
    )
    assert to_multiset(warehouse.table(SUBSCRIBERS).read()) == to_multiset(
        [accepted(make_subscriber(1))]
    )


def test_preserves_nulls_duplicate_ids_and_shared_emails(spark, warehouse, tmp_path):
    to_validate = [
        make_subscriber(1),
        make_subscriber(1),
        make_subscriber(2, email="1@x"),
    ]
    unchanged = [
        make_subscriber(3, validts=None, email="1@x"),
        make_subscriber(4, checked=True, email="1@x"),
        make_subscriber(5, email=None),
        make_subscriber(None),
    ]
    data_dir = write_tables(tmp_path / "input", {SUBSCRIBERS: to_validate + unchanged})
    subscribers = read_table(spark, data_dir, SUBSCRIBERS)
    report = send_and_report(subscribers, NOW, ACCEPT_ALL_CAMPAIGN, warehouse)
    assert report.first() == (NOW, 6, 6, 3, 3, 3, 100, True)
    assert to_multiset(warehouse.table(SUBSCRIBERS).read()) == to_multiset(
        [*map(accepted, to_validate), *unchanged]
    )
    messages = warehouse.worker_outbox.read().select("id", "recipient")
    assert to_multiset(messages) == to_multiset([(1, "1@x"), (2, "1@x")])


def test_unrelated_runs_add_no_shuffle_to_new_run(spark, warehouse, tmp_path):
    later_as_of = NOW + 10 * DAY
    rows = [
        make_subscriber(n, later_as_of + 1 if n else NOW + 1, checked=True)
        for n in range(1001)
    ]
    subscribers = make_df(spark, SUBSCRIBERS, rows)
    send_and_report(subscribers, NOW, ACCEPT_ALL_CAMPAIGN, warehouse)
    with settings(spark, NO_BROADCASTS), event_log(spark, tmp_path / "log") as log:
        report = send_and_report(
            subscribers, later_as_of, ACCEPT_ALL_CAMPAIGN, warehouse
        )
    assert rows_shuffled(log) // 1000 == 1
    assert report.first() == (later_as_of, 1000, 1000, 0, 0, 0, 100, True)


def test_payloads_are_shuffled_once(spark, warehouse, tmp_path):
    random_bytes = random.Random(1).randbytes
    jobs = [
        (n, NOW, None, payload(make_subscriber(n), note=random_bytes(5000).hex()))
        for n in range(100)
    ]
    worker = QueueWorker(
        add_file(tmp_path, JOB_QUEUE, jobs), ACCEPT_ALL_CAMPAIGN, warehouse
    )
    with settings(spark, NO_BROADCASTS), event_log(spark, tmp_path / "log") as log:
        worker.work_off()
    shuffle_bytes = sum_task_metric(
        log, "Shuffle Write Metrics", "Shuffle Bytes Written"
    )
    assert shuffle_bytes < 1.5 * sum(len(job[3]) for job in jobs)
    assert worker.grand_totals().first() == (100, 100, 100, 0)


@pytest.mark.parametrize("joins", [{}, NO_BROADCASTS])
def test_pending_and_corrupt_jobs_retain_payloads(spark, warehouse, tmp_path, joins):
    def time_out_on_one(email):
        if email == "1@x":
            raise TimeoutError("no answer")
        return True

    pending_jobs = [
        (1, NOW, None, payload(make_subscriber(1), note="kept")),
        (2, NOW, None, payload(make_subscriber(2, email="1@x"))),
        (None, NOW, None, payload(make_subscriber(1))),
    ]
    resolved_jobs = [
        (1, NOW, None, payload(make_subscriber(3))),
        (4, NOW, None, payload(make_subscriber(4, checked=True, email="1@x"))),
    ]
    corrupt_jobs = [(5, NOW, None, None), (6, NOW, None, ""), (7, NOW, None, "{")]
    queue = add_file(
        tmp_path, JOB_QUEUE, 2 * (pending_jobs + resolved_jobs + corrupt_jobs)
    )
    worker = QueueWorker(queue, Campaign(Service(time_out_on_one)), warehouse)
    with settings(spark, joins):
        worker.work_off()
    assert to_multiset(worker.waiting.read()) == to_multiset(pending_jobs)
    assert to_multiset(worker.quarantine.read()) == to_multiset(corrupt_jobs)
    assert worker.grand_totals().first() == (2, 1, 1, 3)
