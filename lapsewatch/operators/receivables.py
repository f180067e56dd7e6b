"""Reconcile order amounts against collected payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.statuses import payment_succeeded
from lapsewatch.operators.sequences import sum_preceding
from lapsewatch.operators.skew import find_hot_keys, salted_join
from lapsewatch.sources.tables import MONEY_TOTAL


def reconcile_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders that are marked paid but 'underpaid', 'overpaid', or settled but 'unflagged'."""
    issue_sql = """
        CASE WHEN payed AND coalesce(received, 0) < amount THEN 'underpaid'
             WHEN received > amount THEN 'overpaid'
             WHEN NOT payed AND received = amount THEN 'unflagged'
        END AS issue
    """
    collected_sql = f"CAST(coalesce(received, 0) AS {MONEY_TOTAL}) AS collected"
    balances = _with_amount_received(orders, payments)
    return balances.selectExpr(
        "id", "user_id", "amount", collected_sql, issue_sql
    ).dropna(subset="issue")


def excess_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return successful payments made after earlier ones had already covered the order."""
    successful_payments = payments.filter(payment_succeeded()).select(
        "id", "order_id", "amount"
    )
    hot_keys = find_hot_keys(payments, "order_id")
    running_totals = sum_preceding(
        successful_payments,
        "order_id",
        "id",
        F.col("amount"),
        "paid_before",
        hot=hot_keys,
    )
    subsequent_payments = running_totals.filter(F.isnotnull("paid_before"))
    prices = orders.select(
        F.col("id").alias("order_id"), F.col("amount").alias("price")
    )
    return (
        salted_join(
            subsequent_payments, prices, "order_id", spread_by="id", hot=hot_keys
        )
        .filter("paid_before >= price")
        .select("id", "order_id", "amount", F.col("paid_before").cast(MONEY_TOTAL))
    )


def top_debtors(
    accounts: DataFrame, orders: DataFrame, payments: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the existing accounts with the largest balance due on unpaid orders, ranked from 1."""
    debts = (
        _with_amount_received(orders.filter(~F.col("payed")), payments)
        .selectExpr("user_id AS id", "amount - coalesce(received, 0) AS remainder")
        .filter("remainder > 0")
        .groupBy("id")
        .agg(
            F.sum("remainder").cast(MONEY_TOTAL).alias("debt"),
            F.count("*").alias("open_orders"),
        )
    )
    sort_order = F.desc("debt"), F.asc("id")
    top_accounts = accounts.join(debts, "id").orderBy(*sort_order).limit(limit)
    return top_accounts.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def _with_amount_received(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the sum of each order's successful payments, which is null if it has none."""
    payments_by_order = payments.filter(payment_succeeded()).groupBy(
        F.col("order_id").alias("id")
    )
    return orders.join(
        payments_by_order.agg(F.sum("amount").alias("received")), "id", "left"
    )
