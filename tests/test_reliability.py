"""Test account reliability rules against hand-calculated cases."""

from decimal import Decimal
from itertools import count

import pytest

from lapsewatch.operators import reliability
from lapsewatch.sources.tables import ACCOUNTS, ORDERS, PAYMENTS
from tests.support import make_df

# name: paid and unpaid orders; successful, failed and pending payments; the expected reason
CASES = {
    "qualifies": (3, 1, 9, 1, 0, "reliable"),
    "ratio of exactly 2": (2, 1, 10, 0, 0, "few_paid"),
    "ratio of 2.5": (5, 2, 10, 0, 0, "reliable"),
    "paid everything": (5, 0, 10, 0, 0, "fully_paid"),
    "exactly 15% failed": (3, 1, 17, 3, 0, "many_failures"),
    "one in seven failed": (3, 1, 6, 1, 0, "reliable"),
    "pending counts": (3, 1, 8, 0, 2, "many_failures"),
    "never tried": (3, 1, 0, 0, 0, "no_payments"),
    "never ordered": (0, 0, 0, 0, 0, "no_orders"),
}
RELIABLE_CASE_NAMES = {name for name, case in CASES.items() if case[-1] == "reliable"}


@pytest.fixture(scope="module")
def tables(spark):
    orders, payments, ids = [], [], count()
    for user_id, (paid, unpaid, successful, failed, pending, _) in enumerate(
        CASES.values()
    ):
        orders += [
            (next(ids), user_id, Decimal(1), is_paid)
            for is_paid in [True] * paid + [False] * unpaid
        ]
        statuses = (
            ["Success"] * successful + ["failed"] * failed + ["pending"] * pending
        )
        payments += [
            (next(ids), orders[-1][0], Decimal(1), "card", status)
            for status in statuses
        ]
    accounts = make_df(spark, ACCOUNTS, list(enumerate(CASES)))
    return accounts, make_df(spark, ORDERS, orders), make_df(spark, PAYMENTS, payments)


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, RELIABLE_CASE_NAMES),
        ({"include_fully_paid": True}, RELIABLE_CASE_NAMES | {"paid everything"}),
        ({"min_paid_ratio": 2.5}, RELIABLE_CASE_NAMES - {"ratio of 2.5"}),
        ({"max_failure_rate": 0.2}, RELIABLE_CASE_NAMES | {"exactly 15% failed"}),
        ({"max_failure_rate": 1 / 7}, RELIABLE_CASE_NAMES - {"one in seven failed"}),
    ],
)
def test_thresholds_are_exclusive(tables, options, expected):
    reliable_df = reliability.reliable_accounts(*tables, **options)
    assert {row.username for row in reliable_df.collect()} == expected


def test_each_account_has_expected_reason(tables):
    reasons = reliability.reliability_reasons(*tables).orderBy("id").collect()
    assert [row.reason for row in reasons] == [case[-1] for case in CASES.values()]
