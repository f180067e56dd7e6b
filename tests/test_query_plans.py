"""Test the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from lapsewatch.queries import billing, mailing_list, operations, reminders
from tests.support import settings


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        metadata_conf = {"spark.sql.maxMetadataStringLength": "2000"}
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **metadata_conf}
        ):
            job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_count_ready_pushes_down_expiry_filter_and_prunes_columns(plan_of):
    plan = plan_of(reminders.count_ready)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(validts,1704326400\)", plan)
    assert "ReadSchema: struct<validts:bigint,valid:boolean>" in plan


def test_reliable_accounts_scans_each_table_once_and_prunes_amounts(plan_of):
    plan = plan_of(billing.reliable_accounts)
    assert plan.count("FileScan") == 3 and plan.count("Exchange") == 4
    assert "amount" not in plan and "Broadcast" not in plan


def test_payloads_and_timestamps_are_parsed_once_per_row(plan_of):
    plan = plan_of(operations.run_progress)
    assert plan.count("from_json(ArrayType") == 1
    assert plan.count("unix_seconds(") == 1


def test_job_traces_use_single_shuffle(plan_of):
    assert plan_of(operations.job_traces).count("Exchange") == 1


def test_per_domain_sample_limit_is_applied_before_shuffle(plan_of):
    plan = plan_of(mailing_list.sample_unchecked_addresses)
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_typo_suggestions_avoid_shuffle(plan_of):
    assert "Exchange" not in plan_of(mailing_list.domain_typo_suggestions)


@pytest.mark.parametrize("job", [billing.top_debtors, reminders.page_due_subscribers])
def test_top_n_queries_avoid_global_sort(plan_of, job):
    assert "TakeOrderedAndProject" in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        reminders.assign_batches,
        operations.missed_reminders,
        operations.job_traces,
        billing.excess_payments,
        billing.failure_streaks,
        billing.payment_retry_outcomes,
    ],
)
def test_ordered_and_range_queries_stay_parallel_and_in_jvm(plan_of, job):
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan_of(job))
