"""Reports on accounts, orders and payment attempts."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import attempts, estimates, receivables, reliability
from lapsewatch.sources.readers import read_table, read_tables
from lapsewatch.sources.tables import ACCOUNTS, ORDERS, PAYMENTS


def reliable_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_paid_ratio: float = reliability.MIN_PAID_RATIO,
    max_failure_rate: float = reliability.MAX_FAILURE_RATE,
    include_fully_paid: bool = False,
) -> DataFrame:
    """Return accounts with a high paid-to-unpaid order ratio and a low payment failure rate."""
    tables = read_tables(spark, data_dir, ACCOUNTS, ORDERS, PAYMENTS)
    return reliability.reliable_accounts(
        *tables, min_paid_ratio, max_failure_rate, include_fully_paid
    )


def payments_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its order to add ``user_id``."""
    return reliability.payments_with_owner(
        *read_tables(spark, data_dir, PAYMENTS, ORDERS)
    )


def order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid and unpaid orders per user, including users with deleted accounts."""
    return reliability.order_stats(read_table(spark, data_dir, ORDERS))


def payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and failed payments per user, including users with deleted accounts."""
    return reliability.payment_stats(*read_tables(spark, data_dir, PAYMENTS, ORDERS))


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four counts used to assess the reliability of each account with payments."""
    return reliability.account_profiles(
        *read_tables(spark, data_dir, ACCOUNTS, ORDERS, PAYMENTS)
    )


def reliability_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    min_paid_ratio: float = reliability.MIN_PAID_RATIO,
    max_failure_rate: float = reliability.MAX_FAILURE_RATE,
) -> DataFrame:
    """Return the reason each account is or is not classified as reliable."""
    tables = read_tables(spark, data_dir, ACCOUNTS, ORDERS, PAYMENTS)
    return reliability.reliability_reasons(*tables, min_paid_ratio, max_failure_rate)


def reliability_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reliable accounts for each combination of thresholds in a grid."""
    return reliability.reliability_threshold_grid(account_profiles(spark, data_dir))


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose paid flag or amount doesn't match the amount collected."""
    return receivables.reconcile_orders(*read_tables(spark, data_dir, ORDERS, PAYMENTS))


def excess_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments to refund because their order was already paid in full."""
    return receivables.excess_payments(*read_tables(spark, data_dir, ORDERS, PAYMENTS))


def top_debtors(spark: SparkSession, data_dir: str, *, limit: int = 100) -> DataFrame:
    """Rank the accounts with the largest outstanding balances."""
    return receivables.top_debtors(
        *read_tables(spark, data_dir, ACCOUNTS, ORDERS, PAYMENTS), limit
    )


def pay_system_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payment counts, order counts and amounts by payment system and status."""
    return attempts.pay_system_report(read_table(spark, data_dir, PAYMENTS))


def payment_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retry success rates by failed payment system and the system tried next."""
    return attempts.payment_retry_outcomes(read_table(spark, data_dir, PAYMENTS))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's longest and current streak of consecutive failed payments."""
    return attempts.failure_streaks(*read_tables(spark, data_dir, ORDERS, PAYMENTS))


def approx_payers_per_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per payment system, and how many had a failed payment."""
    return estimates.payers_per_system(*read_tables(spark, data_dir, ORDERS, PAYMENTS))


def approx_failure_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of per-customer failure rates to help choose a threshold."""
    return estimates.failure_rate_quantiles(
        *read_tables(spark, data_dir, ORDERS, PAYMENTS)
    )
