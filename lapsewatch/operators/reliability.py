"""Identify billing accounts that pay reliably.

An order's paid status depends only on its ``payed`` flag. Any unsuccessful payment, including a
pending one, counts as failed. Thresholds are compared exactly, using integer arithmetic.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.statuses import payment_succeeded
from lapsewatch.operators.skew import salted_join

MIN_PAID_RATIO = 2
MAX_FAILURE_RATE = 0.15


def payments_with_owner(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's ``user_id`` to each payment, dropping payments with no matching order."""
    order_users = orders.select(F.col("id").alias("order_id"), "user_id")
    joined = salted_join(payments, order_users, "order_id", spread_by="id")
    return joined.select(*payments.columns, "user_id")


def order_stats(orders: DataFrame) -> DataFrame:
    """Count ``paid_orders`` and ``unpaid_orders`` for each user."""
    return orders.groupBy("user_id").agg(*_order_counts())


def payment_stats(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Count ``total_payments`` and ``failed_payments`` for each user with at least one payment."""
    return (
        orders.join(payments_per_order(payments), "id")
        .groupBy("user_id")
        .agg(*payment_counts())
    )


def user_stats(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return order and payment counts per user ``id`` with an order, scanning each table once.

    Payments are pre-aggregated per order, so each order is counted once and an order with a
    large share of all payments doesn't skew the join.
    """
    joined = orders.join(payments_per_order(payments), "id", "left")
    return joined.groupBy(F.col("user_id").alias("id")).agg(
        *_order_counts(), *payment_counts()
    )


def account_profiles(
    accounts: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return accounts that have at least one payment, with their order and payment counts."""
    return accounts.join(
        user_stats(orders, payments).filter("total_payments > 0"), "id"
    )


def is_reliable(
    min_paid_ratio: float = MIN_PAID_RATIO,
    max_failure_rate: float = MAX_FAILURE_RATE,
    include_fully_paid: bool = False,
) -> Column:
    """Return whether a profile is strictly above the paid ratio and strictly below the failure rate.

    Accounts with no unpaid orders have no paid ratio and are excluded unless ``include_fully_paid``.
    """
    return F.expr(
        _reliable_predicate(min_paid_ratio, max_failure_rate, include_fully_paid)
    )


def reliable_accounts(
    accounts: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    min_paid_ratio: float = MIN_PAID_RATIO,
    max_failure_rate: float = MAX_FAILURE_RATE,
    include_fully_paid: bool = False,
) -> DataFrame:
    """Return the ``id, username`` of accounts that satisfy :func:`is_reliable`."""
    predicate = is_reliable(min_paid_ratio, max_failure_rate, include_fully_paid)
    return (
        account_profiles(accounts, orders, payments)
        .filter(predicate)
        .select("id", "username")
    )


def reliability_reasons(
    accounts: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    min_paid_ratio: float = MIN_PAID_RATIO,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return each account's paid ratio, failure rate and first exclusion reason (or 'reliable')."""
    reason_sql = f"""
        CASE WHEN paid_orders IS NULL THEN 'no_orders'
             WHEN total_payments = 0 THEN 'no_payments'
             WHEN NOT {_failure_rate_predicate(max_failure_rate)} THEN 'many_failures'
             WHEN unpaid_orders = 0 THEN 'fully_paid'
             WHEN NOT {_paid_ratio_predicate(min_paid_ratio)} THEN 'few_paid'
             ELSE 'reliable'
        END AS reason
    """
    return accounts.join(user_stats(orders, payments), "id", "left").selectExpr(
        "id",
        "try_divide(paid_orders, unpaid_orders) AS paid_ratio",
        "try_divide(failed_payments, total_payments) AS failure_rate",
        reason_sql,
    )


def reliability_threshold_grid(
    profiles: DataFrame,
    paid_ratios: Sequence[int] = (1, 2, 3, 5),
    failure_percents: Sequence[int] = (5, 10, 15, 20, 30),
) -> DataFrame:
    """Count the reliable accounts for each pair of thresholds in a single pass."""

    def build_cell(ratio: int, percent: int) -> Column:
        rate = Fraction(percent, 100)
        return F.expr(f"""named_struct(
            'min_paid_ratio', {ratio:d},
            'max_failure_percent', {percent:d},
            'reliable', count_if({_reliable_predicate(ratio, rate, False)}),
            'with_fully_paid', count_if({_reliable_predicate(ratio, rate, True)}))""")

    cells = F.array(
        *(build_cell(*pair) for pair in product(paid_ratios, failure_percents))
    )
    return profiles.agg(cells.alias("cells")).select(F.inline("cells"))


def diff_account_lists(
    before: DataFrame, after: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compare two account lists, labeling each account's ``change`` as 'joined', 'stayed' or
    'left', or as 'deleted' if it no longer exists in ``accounts``."""
    change_sql = """
        CASE WHEN still_stored IS NULL THEN 'deleted' WHEN old_name IS NULL THEN 'joined'
             WHEN new_name IS NULL THEN 'left' ELSE 'stayed' END AS change
    """
    joined = before.toDF("id", "old_name").join(
        after.toDF("id", "new_name"), "id", "full"
    )
    existing_accounts = accounts.selectExpr("id", "true AS still_stored")
    return joined.join(existing_accounts, "id", "left").selectExpr(
        "id", "coalesce(new_name, old_name) AS username", change_sql
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Count ``attempts`` and ``failures`` for each order ``id`` with at least one payment."""
    counts = F.count("*").alias("attempts"), F.count_if(~payment_succeeded()).alias(
        "failures"
    )
    return payments.groupBy(F.col("order_id").alias("id")).agg(*counts)


def payment_counts() -> list[Column]:
    """Return ``total_payments`` and ``failed_payments`` aggregates of :func:`payments_per_order`."""
    return [
        F.expr("coalesce(sum(attempts), 0) AS total_payments"),
        F.expr("coalesce(sum(failures), 0) AS failed_payments"),
    ]


def _order_counts() -> list[Column]:
    return [
        F.expr("count_if(payed) AS paid_orders"),
        F.expr("count_if(NOT payed) unpaid_orders"),
    ]


def _reliable_predicate(
    paid_ratio: float, failure_rate: float | Fraction, include_fully_paid: bool
) -> str:
    predicate = f"{_paid_ratio_predicate(paid_ratio)} AND {_failure_rate_predicate(failure_rate)}"
    return predicate if include_fully_paid else f"{predicate} AND unpaid_orders > 0"


def _paid_ratio_predicate(ratio: float) -> str:
    numerator, denominator = Fraction(ratio).limit_denominator().as_integer_ratio()
    return f"(paid_orders * {denominator} > unpaid_orders * {numerator})"


def _failure_rate_predicate(rate: float | Fraction) -> str:
    numerator, denominator = Fraction(rate).limit_denominator().as_integer_ratio()
    return f"(failed_payments * {denominator} < total_payments * {numerator})"
