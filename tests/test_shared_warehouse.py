"""Test that successive jobs on a shared warehouse see consistent table versions and spend."""

import pytest

from lapsewatch.functions.expiry import DAY
from lapsewatch.queries import DRY_RUN_AS_OF as NOW
from lapsewatch.queries import (
    billing,
    operations,
    reminders,
    reminders_sql,
    streams,
    upkeep,
    upkeep_sql,
)
from lapsewatch.services import FLAKY_DRY_RUN_VALIDATOR
from lapsewatch.sources import tables
from lapsewatch.sources.readers import read_table
from lapsewatch.sources.warehouse import Warehouse
from tests.awkward_rows import TABLES
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    run_sql,
    write_tables,
)
from tests.test_upkeep import inject_write_failure

BILLING_TABLES = (tables.PAYMENTS, tables.ORDERS, tables.ACCOUNTS)


@pytest.fixture
def in_place(tmp_path):
    return write_tables(tmp_path / "tables", TABLES)


def test_streamed_verdicts_update_shared_subscribers_table(spark, in_place):
    streams.stream_apply_verdicts(spark, in_place, output=in_place)
    current = read_table(spark, in_place, tables.SUBSCRIBERS)
    assert_matches_sql(current, in_place, upkeep_sql.APPLY_VERDICTS_SQL)

    after_load = upkeep.load_subscribers(spark, in_place, output=in_place)
    after_restart = streams.stream_apply_verdicts(spark, in_place, output=in_place)
    assert after_restart.count() == after_load.count() > current.count()


def test_seeding_preserves_existing_subscribers(spark, tmp_path):
    existing = [(40, "ann", None, True, True, True, "ann@x")]
    data_dir = write_tables(tmp_path, {tables.SUBSCRIBERS: existing})
    seeded = upkeep.seed_subscribers(spark, data_dir, rows=3, output=data_dir).collect()
    assert sorted(row.id for row in seeded) == [40, 41, 42] and existing[0] in seeded


def test_streams_and_snapshots_read_latest_billing_table_versions(
    spark, sample_dir, warehouse
):
    root = warehouse.root
    initial = to_multiset(
        streams.stream_reliable_accounts(spark, sample_dir, output=root)
    )
    upkeep.upsert_payments(spark, sample_dir, output=root)
    upkeep.cascade_delete(spark, sample_dir, output=root)
    streamed = streams.stream_reliable_accounts(spark, sample_dir, output=root)
    assert to_multiset(streamed.select("id", "username")) == to_multiset(
        billing.reliable_accounts(spark, root)
    )
    assert to_multiset(streamed) != initial

    upkeep.apply_verdicts(spark, sample_dir, output=root)
    row_counts = dict(
        upkeep.snapshot_tables(spark, root).select("table_name", "row_count").collect()
    )
    assert all(
        row_counts[table.name] == warehouse.table(table).read().count()
        for table in BILLING_TABLES
    )


def test_campaign_preserves_previous_day_verdicts(spark, awkward_dir, warehouse):
    checked = []
    for day in range(2):
        reminders.run_campaign(
            spark, awkward_dir, as_of=NOW + day * DAY, output=warehouse.root
        )
        checked.append(
            to_multiset(warehouse.table(tables.SUBSCRIBERS).read().filter("checked"))
        )
    assert checked[0] < checked[1]


def test_job_numbers_are_unique_across_runs(spark, awkward_dir, warehouse):
    for day in (0, 1, 2, 1):
        reminders.enqueue_due_jobs(
            spark, awkward_dir, as_of=NOW + day * DAY, output=warehouse.root
        )
    jobs = operations.decode_jobs(spark, warehouse.root).collect()
    due_count = sum(
        run[1]
        for run in sorted(run_sql(awkward_dir, reminders_sql.DAILY_CAMPAIGNS_SQL))[:3]
    )
    assert len(jobs) == len({job.job_no for job in jobs}) == due_count


def test_audits_track_queued_campaign_through_validator_outage(
    spark, sample_dir, warehouse
):
    root = warehouse.root
    options = {"validator": FLAKY_DRY_RUN_VALIDATOR, "output": root}
    report = reminders.send_and_report(spark, sample_dir, **options)
    first_run = report.first()
    assert not first_run.finished and first_run.percent < 100
    assert to_multiset(operations.run_progress(spark, root)) == to_multiset(
        report.drop("sent", "spent")
    )
    assert (
        operations.requeue_lost_jobs(spark, root).count()
        == first_run.jobs - first_run.handled
    )

    reminders.send_and_report(spark, sample_dir, as_of=NOW + 2 * DAY, output=root)
    assert all(run.finished for run in operations.run_progress(spark, root).collect())
    full_run_sql = (
        f"SELECT as_of, handled, sent, spent FROM ({reminders_sql.SEND_AND_REPORT_SQL})"
    )
    assert_matches_sql(
        warehouse.run_summaries.read(as_of=NOW), sample_dir, full_run_sql
    )
    total_spend = max(
        day.spent_total for day in operations.cumulative_spend(spark, root).collect()
    )
    assert (
        total_spend == warehouse.verdicts.read().filter("verdict IS NOT NULL").count()
    )
    assert total_spend == warehouse.audit_log.read().filter("event = 'charged'").count()


def test_billing_refresh_matches_uninterrupted_run_after_each_table_write_fails(
    spark, in_place, warehouse, monkeypatch
):
    upkeep.refresh_reliable_accounts(spark, in_place, output=warehouse.root)
    for table in BILLING_TABLES:
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_write_failure(patch, table)
            upkeep.refresh_reliable_accounts(spark, in_place, output=in_place)
        assert to_multiset(read_table(spark, in_place, table)) == to_multiset(
            TABLES[table]
        )
    report = upkeep.refresh_reliable_accounts(spark, in_place, output=in_place)

    assert_matches_sql(report, in_place, upkeep_sql.REFRESH_RELIABLE_ACCOUNTS_SQL)
    for table in BILLING_TABLES:
        assert to_multiset(read_table(spark, in_place, table)) == to_multiset(
            warehouse.table(table).read()
        )
    reliable_df = Warehouse(spark, in_place).reliable_lists.read(moment="after")
    assert to_multiset(reliable_df) == to_multiset(
        billing.reliable_accounts(spark, in_place)
    )
