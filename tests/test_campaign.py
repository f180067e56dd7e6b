"""Tests that campaign runs pay to validate each address once and are idempotent and resumable."""

import os
from pathlib import Path

import pytest

from lapsewatch.functions.expiry import DAY
from lapsewatch.plans import campaign
from lapsewatch.plans.campaign import Campaign
from lapsewatch.plans.validation import read_stored_verdicts, validate_emails
from lapsewatch.queries import DRY_RUN_AS_OF as NOW
from lapsewatch.queries import reminders, streams
from lapsewatch.queries import reminders_sql as sql
from lapsewatch.services import DRY_RUN_VALIDATOR, Service, ServiceError, digest_accepts
from lapsewatch.sources.readers import read_table
from lapsewatch.sources.stores import VersionedTable
from lapsewatch.sources.tables import SUBSCRIBERS
from tests import awkward_rows
from tests.support import SimulatedCrash, assert_matches_sql, to_multiset, run_sql


@pytest.fixture
def subscribers(spark, awkward_dir):
    return read_table(spark, awkward_dir, SUBSCRIBERS)


@pytest.fixture
def to_buy(awkward_dir):
    return dict(run_sql(awkward_dir, sql.NEEDS_VALIDATION_SQL))


def make_emails_df(spark, count):
    return spark.range(count).selectExpr("id", "id || '@x' AS email")


def expected_after_write_back(validated_ids):
    for row in awkward_rows.SUBSCRIBERS:
        yield (
            (*row[:4], True, digest_accepts(row[6]), row[6])
            if row[0] in validated_ids
            else row
        )


def test_run_writes_all_outputs_and_validates_each_email_once(
    subscribers, warehouse, calls, to_buy, awkward_dir
):
    config = Campaign(calls.service(digest_accepts))
    run = campaign.run_campaign(subscribers, NOW, config, warehouse)

    assert_matches_sql(warehouse.outbox.read(), awkward_dir, sql.RUN_CAMPAIGN_SQL)
    assert_matches_sql(
        warehouse.audit_log.read().drop("as_of"), awkward_dir, sql.AUDIT_LOG_SQL
    )
    totals_sql = f"SELECT as_of, handled, sent, spent FROM ({sql.SEND_AND_REPORT_SQL})"
    assert_matches_sql(warehouse.run_summaries.read(), awkward_dir, totals_sql)
    assert to_multiset(run.subscribers) == to_multiset(
        expected_after_write_back(to_buy)
    )
    assert Path(warehouse.root, "audit_log", "run_day=2024-01-01").is_dir()
    assert sorted(calls.arguments()) == sorted(to_buy.values())


def test_rerun_does_not_revalidate_or_duplicate_output(
    subscribers, warehouse, calls, to_buy
):
    config = Campaign(calls.service(digest_accepts))
    first = campaign.run_campaign(subscribers, NOW, config, warehouse)
    rerun = campaign.run_campaign(subscribers, NOW, config, warehouse)
    rerun_on_updated = campaign.run_campaign(first.subscribers, NOW, config, warehouse)

    assert len(calls.arguments()) == len(to_buy)
    assert to_multiset(rerun.summary) == to_multiset(first.summary)
    assert rerun_on_updated.summary.first().spent == 0
    assert to_multiset(warehouse.outbox.read()) == to_multiset(first.outbox)
    assert to_multiset(warehouse.run_summaries.read()) == to_multiset(first.summary)
    assert to_multiset(warehouse.audit_log.read()) == to_multiset(first.audit_log)


def test_lead_days_template_and_unit_cost_are_configurable(subscribers, warehouse):
    config = Campaign(DRY_RUN_VALIDATOR, [32], "me@x", "Dear %s", unit_cost=7)
    run = campaign.run_campaign(subscribers, NOW, config, warehouse)
    expiries = (NOW + 32 * DAY - 1, NOW + 32 * DAY)
    due = [row for row in awkward_rows.SUBSCRIBERS if row[2] in expiries]
    sendable = [row for row in due if (row[5] if row[4] else digest_accepts(row[6]))]
    assert to_multiset(run.outbox) == to_multiset(
        (NOW, r[0], "me@x", r[6], f"Dear {r[1]}") for r in sendable
    )
    assert run.summary.first().spent == 7 * sum(not row[4] for row in due)


def test_daily_campaigns_resume_from_first_incomplete_run(
    spark, awkward_dir, warehouse, calls, monkeypatch
):
    original_write = VersionedTable.write

    def crash_at_end_of_third_run(table, rows, label="", **kwargs):
        if label == f"run-{NOW + 2 * DAY}":
            raise SimulatedCrash
        return original_write(table, rows, label=label, **kwargs)

    options = {"validator": calls.service(digest_accepts), "output": warehouse.root}
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionedTable, "write", crash_at_end_of_third_run)
        reminders.daily_campaigns(spark, awkward_dir, **options)
    report = reminders.daily_campaigns(spark, awkward_dir, **options)

    assert_matches_sql(report, awkward_dir, sql.DAILY_CAMPAIGNS_SQL)
    assert len(calls.arguments()) == max(row.spent_total for row in report.collect())
    version_counts = [
        len(list(run.glob("v*")))
        for run in sorted(Path(warehouse.outbox.path).iterdir())
    ]
    assert version_counts == [1, 1, 2, 1]


def test_resume_validates_only_new_rows(spark, awkward_dir, warehouse, calls):
    options = {"validator": calls.service(digest_accepts), "output": warehouse.root}
    resumed = reminders.resume_campaign(spark, awkward_dir, **options)
    rows = resumed.collect()
    email_by_id = {row[0]: row[6] for row in awkward_rows.SUBSCRIBERS}

    new_verdicts = {
        email_by_id[row.id]: row.verdict for row in rows if row.verdict_source == "new"
    }
    assert new_verdicts and sorted(calls.arguments()) == sorted(new_verdicts)
    assert dict(read_stored_verdicts(warehouse).collect()) == new_verdicts
    to_send = [(row.id,) for row in rows if row.action == "send"]
    assert to_multiset(warehouse.outbox.read().select("id")) == to_multiset(to_send)


def test_queued_mailing_reports_per_run_totals(
    spark, awkward_dir, warehouse, calls, to_buy
):
    options = {"validator": calls.service(digest_accepts), "output": warehouse.root}
    for _ in range(2):
        report = reminders.send_and_report(spark, awkward_dir, **options)
        assert_matches_sql(report, awkward_dir, sql.SEND_AND_REPORT_SQL)
    messages = streams.stream_reminders(spark, warehouse.root, **options)
    assert_matches_sql(messages, awkward_dir, sql.RUN_CAMPAIGN_SQL)
    assert to_multiset(warehouse.table(SUBSCRIBERS).read()) == to_multiset(
        expected_after_write_back(to_buy)
    )

    next_day = reminders.send_and_report(
        spark, warehouse.root, as_of=NOW + DAY, **options
    ).first()
    _, handled, sent, spent, spent_total = sorted(
        run_sql(awkward_dir, sql.DAILY_CAMPAIGNS_SQL)
    )[1]
    assert next_day == (NOW + DAY, handled, handled, sent, spent, 100, True)
    assert len(calls.arguments()) == spent_total


@pytest.mark.parametrize("limit", [1, 3, 10])
def test_validator_respects_concurrency_limit(spark, warehouse, calls, limit):
    validator = calls.service(digest_accepts, delay=0.03, concurrency=limit)
    validate_emails(make_emails_df(spark, 60), validator, warehouse)
    assert limit // 4 <= calls.most_at_once() <= limit


def test_slow_call_concurrency_exceeds_core_count(spark, warehouse, calls):
    validate_emails(
        make_emails_df(spark, 300), calls.service(digest_accepts, delay=0.5), warehouse
    )
    assert 30 < calls.most_at_once() <= 150


def test_retries_only_timed_out_emails(spark, warehouse, calls):
    def time_out_on_one(email):
        if email == "3@x":
            raise TimeoutError("no answer")
        return True

    first = validate_emails(
        make_emails_df(spark, 5), Service(time_out_on_one), warehouse
    )
    assert [row.id for row in first.collect() if row.verdict is None] == [3]
    assert (
        "TimeoutError"
        in warehouse.verdicts.read().filter("email = '3@x'").first().error
    )

    second = validate_emails(
        make_emails_df(spark, 5), calls.service(lambda _: False), warehouse
    )
    assert [row.id for row in second.collect() if not row.verdict] == [3]
    assert calls.arguments() == ["3@x"]


def test_crashed_task_is_retried_without_duplicate_verdicts(spark, warehouse, tmp_path):
    marker = tmp_path / "has died"

    def crash_once(email):
        if email == "30@x" and not marker.exists():
            marker.touch()
            os._exit(1)
        return digest_accepts(email)

    verdicts = validate_emails(
        make_emails_df(spark, 60), Service(crash_once), warehouse
    )
    assert marker.exists() and warehouse.verdicts.read().count() == 60
    assert to_multiset(verdicts) == to_multiset(
        (n, f"{n}@x", digest_accepts(f"{n}@x")) for n in range(60)
    )


@pytest.mark.parametrize(
    "limits", [{"concurrency": 1, "calls_per_commit": 20}, {"concurrency": 8}]
)
def test_mid_batch_error_preserves_completed_verdicts(spark, warehouse, calls, limits):
    def fail_on_one(email):
        if email == "50@x":
            raise RuntimeError("validator broke down")
        return True

    with pytest.raises(ServiceError, match="broke down"):
        validate_emails(
            make_emails_df(spark, 80), calls.service(fail_on_one, **limits), warehouse
        )
    assert warehouse.verdicts.read().count() == len(calls.arguments())
    verdicts = validate_emails(
        make_emails_df(spark, 80), calls.service(lambda _: True), warehouse
    )

    assert sorted(calls.arguments()) == sorted(f"{n}@x" for n in [*range(80), 50])
    assert verdicts.filter("verdict").count() == 80


def test_slow_service_results_are_committed_at_time_intervals(spark, warehouse, calls):
    validator = calls.service(
        digest_accepts, delay=0.1, concurrency=1, seconds_per_commit=0.35
    )
    verdicts = validate_emails(make_emails_df(spark, 10), validator, warehouse)
    assert warehouse.verdicts.read().select("answered_at").distinct().count() >= 3
    assert (
        len(calls.arguments()) == verdicts.filter("verdict IS NOT NULL").count() == 10
    )
