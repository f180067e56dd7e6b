"""Tests for due-subscriber selection and send eligibility, using hand-computed cases."""

import pytest

from lapsewatch.functions.expiry import DAY
from lapsewatch.operators import audience, outcomes
from lapsewatch.queries import DRY_RUN_AS_OF as NOW
from lapsewatch.sources.tables import SUBSCRIBERS
from tests.support import to_multiset, make_df


def make_expiring_subscribers(spark, seconds_to_expiry):
    rows = [
        (ttl, f"user{ttl}", NOW + ttl, False, True, True, f"{ttl}@x")
        for ttl in seconds_to_expiry
    ]
    return make_df(spark, SUBSCRIBERS, rows)


def test_due_windows_include_bounds_but_exclude_as_of(spark):
    boundaries = [day * DAY + delta for day in range(4) for delta in (-1, 0, 1)]
    due = audience.due_subscribers(make_expiring_subscribers(spark, boundaries), NOW)
    assert dict(due.select("id", "lead_days").collect()) == {
        **dict.fromkeys([1, DAY - 1, DAY], 1),
        **dict.fromkeys([2 * DAY, 2 * DAY + 1, 3 * DAY - 1, 3 * DAY], 3),
    }


def test_adjacent_windows_assign_subscriber_to_smaller_lead_only(spark):
    due = audience.due_subscribers(
        make_expiring_subscribers(spark, [DAY, DAY + 1]), NOW, lead_days=[2, 1, 2]
    )
    assert to_multiset(due.select("id", "lead_days")) == to_multiset(
        [(DAY, 1), (DAY + 1, 2)]
    )


def test_as_of_near_int32_max_does_not_overflow(spark):
    as_of = 2**31 - 10
    assert (
        audience.due_subscribers(
            make_expiring_subscribers(spark, [as_of - NOW + DAY]), as_of
        ).count()
        == 1
    )


@pytest.mark.parametrize("lead_days", [(), (0, 1)])
def test_rejects_empty_or_non_positive_lead_days(spark, lead_days):
    with pytest.raises(ValueError, match="lead_days"):
        audience.due_subscribers(make_expiring_subscribers(spark, [1]), NOW, lead_days)


def test_resolves_charged_and_sendable_flags(spark):
    # (checked, valid, verdict, expected charged, expected sendable)
    cases = [
        (True, True, None, False, True),
        (True, True, False, False, True),
        (True, False, True, False, False),
        (False, False, True, True, True),
        (False, True, False, True, False),
        (False, True, None, False, False),
    ]
    flags = [(n, *case[:2]) for n, case in enumerate(cases)]
    due = spark.createDataFrame(flags, ["id", "checked", "valid"])
    verdicts = [(n, case[2]) for n, case in enumerate(cases) if case[2] is not None]
    resolved = outcomes.resolve_outcomes(
        due, spark.createDataFrame(verdicts, ["id", "verdict"])
    )
    expected = [(n, *case[3:]) for n, case in enumerate(cases)]
    assert to_multiset(resolved.select("id", "charged", "sendable")) == to_multiset(
        expected
    )
    assert outcomes.run_summary(resolved, unit_cost=5).first() == (6, 3, 10)


def test_pagination_returns_every_row_once(spark):
    df = spark.range(25).repartition(4)
    pages = [audience.paginate(df, 10, offset).collect() for offset in (0, 10, 20, 30)]
    assert [row.id for page in pages for row in page] == list(range(25))


def test_pagination_is_contiguous_at_large_offsets(spark):
    df = spark.range(0, 40_000, 2)
    pages = [audience.paginate(df, 5, offset).collect() for offset in (9995, 10_000)]
    assert [row.id for page in pages for row in page] == list(range(19_990, 20_010, 2))


def test_max_batch_size_overrides_target_batch_count(spark):
    batches = audience.assign_batches(
        spark.range(0, 309, 3), target_batches=4, max_size=10
    )
    assert to_multiset(batches) == to_multiset((3 * n, n // 10 + 1) for n in range(103))
