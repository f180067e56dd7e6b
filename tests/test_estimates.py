"""Tests that sketch and sample estimates match exact results within their error bounds."""

import math
import statistics
from collections import Counter

import pytest

from lapsewatch.functions.expiry import DAY
from lapsewatch.operators.domains import sample_unchecked_addresses
from lapsewatch.operators.estimates import WEEK, trailing_reach
from lapsewatch.queries import billing, mailing_list, operations
from lapsewatch.queries.shared_sql import DOMAIN, LOG_LINES, PAYMENTS_WITH_USER_ID
from lapsewatch.sources.readers import read_table
from lapsewatch.sources.tables import SUBSCRIBERS
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def assert_percentiles(rows, values_by_group, percentiles):
    expected = [
        (*group, percentile) for group in values_by_group for percentile in percentiles
    ]
    assert to_multiset(row[:-2] for row in rows) == to_multiset(expected)
    for *group, percentile, size, estimate in rows:
        values = values_by_group[tuple(group)]
        assert size == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values) <= (percentile + 1) * size
        )
        assert (
            100 * sum(value <= estimate for value in values) >= (percentile - 1) * size
        )


def test_approx_reach_per_run_and_trailing_window(spark, data_dir, warehouse):
    query = "SELECT as_of, subscriber_id FROM delivery_receipts WHERE status = 'sent'"
    sent = run_sql(data_dir, query)
    runs = sorted({run for run, _ in sent})

    def expected_reach(as_of, window_seconds):
        return approx_count(
            len(
                {
                    subscriber
                    for run, subscriber in sent
                    if 0 <= as_of - run < window_seconds
                }
            )
        )

    for _ in range(2):
        weekly_reach = mailing_list.approx_reminder_reach(
            spark, data_dir, output=warehouse.root
        )
    two_day_reach = trailing_reach(warehouse.reach_sketches.read(), 2 * DAY)
    for estimates, window_seconds in ((weekly_reach, WEEK), (two_day_reach, 2 * DAY)):
        expected = [
            (run, expected_reach(run, 1), expected_reach(run, window_seconds))
            for run in runs
        ]
        assert sorted(estimates.collect()) == expected


def test_approx_payers_per_system(spark, data_dir):
    exact_sql = f"""WITH {PAYMENTS_WITH_USER_ID}
        SELECT lower(pay_system), count(*), count(DISTINCT user_id),
            count(DISTINCT user_id) FILTER (failed)
        FROM owned GROUP BY 1"""
    assert sorted(billing.approx_payers_per_system(spark, data_dir).collect()) == [
        (system, payments, approx_count(payers), approx_count(failed))
        for system, payments, payers, failed in sorted(run_sql(data_dir, exact_sql))
    ]


def test_approx_failure_rate_quantiles(spark, data_dir):
    exact_sql = f"""WITH {PAYMENTS_WITH_USER_ID},
        rates AS (SELECT count(*) n, count(*) FILTER (failed) / n rate FROM owned GROUP BY user_id)
        SELECT if(n < 10, 'light', if(n < 100, 'regular', 'heavy')), list(rate)
        FROM rates GROUP BY 1"""
    rates = {(band,): values for band, values in run_sql(data_dir, exact_sql)}
    rows = billing.approx_failure_rate_quantiles(spark, data_dir).collect()
    assert_percentiles(rows, rates, [25, 50, 75, 90, 99])


def test_approx_service_latency(spark, data_dir):
    exact_sql = f"""WITH {LOG_LINES}
        SELECT c.run_day, if(c.body ^@ 'Checked ', 'validator', 'transport'), list(c.t - b.t)
        FROM lines c JOIN lines b ON b.log_file = c.log_file AND b.line_no = c.line_no - 1
        WHERE (c.body ^@ 'Checked ' OR c.body ^@ 'Mailed ') AND b.t IS NOT NULL GROUP BY 1, 2"""
    latencies = {
        (day, service): values for day, service, values in run_sql(data_dir, exact_sql)
    }
    rows = operations.approx_service_latency(spark, data_dir).collect()
    assert_percentiles(rows, latencies, [50, 90, 99])


def test_stratified_sample_is_representative_of_unchecked_addresses(spark, data_dir):
    query = f"SELECT {DOMAIN}, list((id, confirmed)) FROM subscribers WHERE NOT checked GROUP BY 1"
    domains = {domain: dict(members) for domain, members in run_sql(data_dir, query)}
    sample = mailing_list.sample_unchecked_addresses(spark, data_dir).collect()

    sample_sizes = Counter(row.domain for row in sample)
    assert sample_sizes == {
        domain: min(len(members), 20) for domain, members in domains.items()
    }
    assert len({row.id for row in sample}) == len(sample)
    assert all(
        row.weight == len(domains[row.domain]) / sample_sizes[row.domain]
        for row in sample
    )

    median = statistics.median(
        row_id for members in domains.values() for row_id in members
    )
    for predicate in (lambda domain, i: domains[domain][i], lambda _, i: i < median):
        total = variance = 0
        for domain, members in domains.items():
            n, k = len(members), sample_sizes[domain]
            proportion = statistics.fmean(
                predicate(domain, row_id) for row_id in members
            )
            total += n * proportion
            variance += (
                n * n * proportion * (1 - proportion) / k * (n - k) / max(n - 1, 1)
            )
        estimate = sum(row.weight for row in sample if predicate(row.domain, row.id))
        assert abs(estimate - total) <= 5 * math.sqrt(variance)


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    subscribers = read_table(spark, sample_dir, SUBSCRIBERS)
    sample = to_multiset(sample_unchecked_addresses(subscribers))
    assert sample == to_multiset(sample_unchecked_addresses(subscribers.repartition(7)))
    assert sample != to_multiset(sample_unchecked_addresses(subscribers, seed=1))
