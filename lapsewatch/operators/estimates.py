"""Approximate distinct counts and percentiles using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.expiry import DAY
from lapsewatch.functions.statuses import payment_succeeded, was_sent
from lapsewatch.operators.reliability import payment_stats
from lapsewatch.operators.worker_logs import service_waits

WEEK = 7 * DAY

# 2^14 HLL registers give a standard error of 0.8%; percentile rank error is at most 0.05%.
_HLL_LG_CONFIG_K = 14
_PERCENTILE_ACCURACY = 2000


def reach_sketches(receipts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the subscribers who were sent a message in each run."""
    sent_df = receipts.filter(was_sent())
    return sent_df.groupBy("as_of").agg(
        _hll_sketch(F.col("subscriber_id")).alias("sketch")
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into one per run. The merge is idempotent for replayed receipts."""
    return sketches.groupBy("as_of").agg(F.hll_union_agg("sketch").alias("sketch"))


def trailing_reach(sketches: DataFrame, window_seconds: int = WEEK) -> DataFrame:
    """Estimate distinct subscribers reached in each run and over its trailing ``window_seconds``."""
    # A trailing window overlaps at most two aligned periods of the same length. Replicate each
    # run into its own period and the next so that periods can be processed independently.
    run_period = F.floor(F.col("as_of") / window_seconds)
    replicated_df = sketches.withColumn(
        "period", F.explode(F.array(run_period, run_period + 1))
    )
    trailing_window = (
        Window.partitionBy("period")
        .orderBy("as_of")
        .rangeBetween(1 - window_seconds, 0)
    )
    merged_df = replicated_df.withColumn(
        "merged", F.hll_union_agg("sketch").over(trailing_window)
    )
    return merged_df.filter(F.col("period") == run_period).select(
        "as_of",
        F.hll_sketch_estimate("sketch").alias("reach_run"),
        F.hll_sketch_estimate("merged").alias("reach_span"),
    )


def payers_per_system(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Count payments and estimate distinct payers and payers with failures per payment system."""
    order_stats = payments.groupBy(
        F.col("order_id").alias("id"), F.lower("pay_system").alias("pay_system")
    ).agg(
        F.count("*").alias("attempts"), F.bool_or(~payment_succeeded()).alias("failed")
    )
    user_id = F.col("user_id")
    return (
        order_stats.join(orders, "id")
        .groupBy("pay_system")
        .agg(
            F.sum("attempts").alias("payments"),
            F.hll_sketch_estimate(_hll_sketch(user_id)).alias("payers"),
            F.hll_sketch_estimate(_hll_sketch(F.when(F.col("failed"), user_id))).alias(
                "failed_payers"
            ),
        )
    )


def failure_rate_quantiles(
    orders: DataFrame,
    payments: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate customer failure rate percentiles for light, regular and heavy payers."""
    customers = payment_stats(payments, orders).selectExpr(
        """CASE WHEN total_payments < 10 THEN 'light'
                WHEN total_payments < 100 THEN 'regular'
                ELSE 'heavy' END AS band""",
        "failed_payments / total_payments AS failure_rate",
    )
    return _percentiles(customers, ["band"], "failure_rate", percentiles, "customers")


def service_latency(
    logs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily latency percentiles, in seconds, for each external service the workers call."""
    latencies = service_waits(logs)
    return _percentiles(
        latencies, ["run_day", "service"], "wait_seconds", percentiles, "calls"
    )


def _hll_sketch(values: Column) -> Column:
    return F.hll_sketch_agg(values, _HLL_LG_CONFIG_K)


def _percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    percentiles: Sequence[int],
    count_col: str,
) -> DataFrame:
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = df.groupBy(*group_cols).agg(
        F.count("*").alias(count_col),
        F.lit(list(percentiles)).alias("percentile"),
        F.percentile_approx(value_col, probabilities, _PERCENTILE_ACCURACY).alias(
            value_col
        ),
    )
    df = summaries.select(
        *group_cols, count_col, F.inline(F.arrays_zip("percentile", value_col))
    )
    return df.select(*group_cols, "percentile", count_col, value_col)
