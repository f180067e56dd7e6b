"""Test jobs against their reference SQL, if any, on sample, edge-case, empty and skewed tables."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from lapsewatch.cli import jobs
from lapsewatch.queries import (
    billing_sql,
    mailing_list_sql,
    operations_sql,
    reminders_sql,
    scoring,
    streams_sql,
    upkeep_sql,
)
from tests.support import assert_matches_sql, settings

JOBS = jobs()
SQL_MODULES = (
    billing_sql,
    mailing_list_sql,
    operations_sql,
    reminders_sql,
    streams_sql,
    upkeep_sql,
)
SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}
TESTED_ELSEWHERE = {"seed_subscribers", "snapshot_tables", *vars(scoring)}
SKEW_HANDLING_JOBS = (
    "cascade_delete",
    "excess_payments",
    "failure_streaks",
    "job_traces",
    "load_orders_and_payments",
    "orphan_rows",
    "payment_retry_outcomes",
    "payments_with_owner",
    "renewal_after_reminder",
    "stale_jobs",
    "stream_counters",
)
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
CASES = [
    *product(["sample_dir", "awkward_dir", "empty_dir"], SQL_STATEMENTS),
    *product(["skewed_dir"], SKEW_HANDLING_JOBS),
]


def compare(spark, name, data_dir, session_settings):
    session = spark.newSession()
    with settings(session, session_settings):
        assert_matches_sql(
            JOBS[name](session, data_dir), data_dir, SQL_STATEMENTS[name]
        )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since query planning dominates on small tables."""
    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if "comparisons" in item.fixturenames:
            folder = item.callspec.params["folder"]
            name = item.callspec.params["name"]
            overrides = (
                NON_DEFAULT_SPARK_CONF
                if folder in ("awkward_dir", "skewed_dir")
                else {}
            )
            data_dir = request.getfixturevalue(folder)
            futures[folder, name] = pool.submit(
                compare, spark, name, data_dir, overrides
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder, name", CASES)
def test_result_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - set(SQL_STATEMENTS) - TESTED_ELSEWHERE)
)
def test_jobs_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert JOBS[name](spark, empty_dir).collect() == []
