"""Payment attempt analytics. Payment ids increase over time; payment systems are case-insensitive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.bitsets import bitmap_word_agg, bitmap_word_index
from lapsewatch.functions.statuses import payment_succeeded
from lapsewatch.operators.reliability import payments_with_owner
from lapsewatch.operators.sequences import last_preceding
from lapsewatch.sources.scratch import stage
from lapsewatch.sources.tables import MONEY_TOTAL


def pay_system_report(payments: DataFrame) -> DataFrame:
    """Roll up payment counts, distinct orders and amounts by payment system and status.

    Subtotals are labelled 'ALL'. ``share`` is a row's fraction of the payments at its parent level.
    Exact distinct order counts use bitmaps, so all three levels come from pre-aggregated rows.
    """
    group_cols = ["word", "pay_system", "status"]
    sum_exprs = F.sum("payments").alias("payments"), F.sum("amount").alias("amount")
    report = (
        payments.withColumns({name: F.lower(name) for name in ("pay_system", "status")})
        .withColumn("payments", F.lit(1))
        .groupBy(bitmap_word_index("order_id"), "pay_system", "status")
        .agg(*sum_exprs, bitmap_word_agg("order_id").alias("orders"))
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(*sum_exprs, F.bit_count(F.bit_or("orders")).alias("orders"))
        .groupBy("pay_system", "status")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("orders").alias("order_count"),
            F.sum("amount").cast(MONEY_TOTAL).alias("amount_total"),
        )
    )
    system_total = F.max("payments").over(Window.partitionBy("pay_system"))
    grand_total = payments.select(F.count("*")).scalar()
    parent_total = F.when(F.isnull("status"), grand_total).otherwise(system_total)
    return report.withColumn("share", F.col("payments") / parent_total).fillna("ALL")


def payment_retry_outcomes(payments: DataFrame) -> DataFrame:
    """Compute the success rate of an order's next attempt after a failure, by payment system pair."""
    attempts = payments.select(
        "id",
        "order_id",
        F.lower("pay_system").alias("system"),
        payment_succeeded().alias("succeeded"),
    )
    lagged_df = last_preceding(
        attempts, "order_id", "id", F.struct("system", "succeeded"), "previous"
    )
    return (
        lagged_df.filter("NOT previous.succeeded")
        .groupBy(
            F.expr("previous.system AS pay_system"), F.expr("system AS next_system")
        )
        .agg(F.count("*").alias("retries"), F.count_if("succeeded").alias("recovered"))
        .withColumn("recovery_rate", F.col("recovered") / F.col("retries"))
    )


def failure_streaks(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the longest and current failure streaks for each user with a failed payment."""
    outcomes = payments.select("id", "order_id", payment_succeeded().alias("succeeded"))
    attempts = stage(payments_with_owner(outcomes, orders).drop("order_id"))
    # Gaps and islands: failures with the same preceding success form a streak. A user's successes
    # form one extra group of length 0, which is the current streak if the last payment succeeded.
    success_id = F.when(F.col("succeeded"), F.col("id"))
    streaks = (
        last_preceding(attempts, "user_id", "id", success_id, "last_success")
        .groupBy("user_id", "succeeded", F.expr("IF(succeeded, NULL, last_success)"))
        .agg(
            F.expr("count_if(NOT succeeded) AS length"),
            F.expr("min(id) AS first_id"),
            F.expr("max(id) AS last_id"),
        )
    )
    user_streaks = streaks.groupBy("user_id").agg(
        F.expr("max(length) AS longest"),
        F.expr("min_by(first_id, struct(-length, first_id)) AS first_payment_id"),
        F.expr("max_by(length, last_id) AS current_streak"),
    )
    return user_streaks.filter("longest > 0")
