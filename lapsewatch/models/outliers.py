"""Outlier detection on account payment behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.statuses import payment_succeeded
from lapsewatch.sources.scratch import materialize

# Signal name -> (metric expression, minimum z-score scale). Metrics are smoothed for accounts
# with few payments. The minimum scale prevents small differences from being flagged as outliers
# when the population has near-zero variance.
_SIGNALS = {
    "many_failures": ("failures / (payments + 5)", 0.05),
    "hammered_order": ("log1p(worst_order_excess)", 0.5),
    "pay_system_hopping": ("failed_systems_per_order", 0.25),
    "tiny_amounts": ("tiny_failures / (payments + 5)", 0.1),
    "huge_amounts": ("log1p(greatest(largest_amount, 0))", 0.5),
}
_TINY_SHARE = 0.02
_QUANTILE_RELATIVE_ERROR = 0.001
_NORMAL_90TH_PERCENTILE = 1.2816


def detect_payment_outliers(
    accounts: DataFrame, orders: DataFrame, payments: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return outlier accounts for review, with their metrics, ``score`` and ``reasons``.

    Each signal is converted to a robust z-score: its deviation from the median, scaled using the
    distance between the median and the 90th percentile, which is insensitive to outliers. An
    account is returned if any score exceeds ``threshold``. ``card_testing`` flags accounts whose
    payments mostly fail and that either use tiny amounts or try many payment systems per order.

    ``worst_order_excess`` is the largest excess of failures over successes on a single order.
    ``tiny_failures`` counts failed payments in the bottom 2% of all amounts.
    """
    account_stats = materialize(
        accounts.join(_aggregate_user_payments(orders, payments), "id")
    )
    metrics = {
        name: F.expr(expr).cast("double") for name, (expr, _) in _SIGNALS.items()
    }
    quantiles = account_stats.withColumns(metrics).approxQuantile(
        list(metrics), [0.5, 0.9], _QUANTILE_RELATIVE_ERROR
    )
    z_scores = {}
    for (name, (_, min_scale)), signal_quantiles in zip(_SIGNALS.items(), quantiles):
        median, p90 = signal_quantiles or (0.0, 0.0)
        scale = max((p90 - median) / _NORMAL_90TH_PERCENTILE, min_scale)
        z_scores[name] = (metrics[name] - median) / scale

    outlier_flags = {name: score > threshold for name, score in z_scores.items()}
    reasons = F.concat_ws(
        ",", *(F.when(flag, name) for name, flag in outlier_flags.items())
    )
    card_testing_signal = (
        outlier_flags["tiny_amounts"] | outlier_flags["pay_system_hopping"]
    )
    return account_stats.select(
        "*",
        F.greatest(*z_scores.values()).alias("score"),
        reasons.alias("reasons"),
        (card_testing_signal & F.expr("2 * failures > payments")).alias("card_testing"),
    ).filter(F.col("score") > threshold)


def _aggregate_user_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute payment metrics per user, pre-aggregating by order before joining to ``orders``."""
    positive_df = payments.filter("amount > 0")
    tiny_threshold = (
        positive_df.approxQuantile("amount", [_TINY_SHARE], _QUANTILE_RELATIVE_ERROR)
        or [0.0]
    )[0]
    order_stats = (
        payments.withColumn("failed", ~payment_succeeded())
        .groupBy(F.col("order_id").alias("id"), F.trim(F.lower("pay_system")))
        .agg(
            F.count("*").alias("payments"),
            F.count_if("failed").alias("failures"),
            F.count_if(F.col("failed") & (F.abs("amount") < tiny_threshold)).alias(
                "tiny"
            ),
            F.max("amount").alias("largest"),
        )
        .groupBy("id")
        .agg(
            *(F.sum(name).alias(name) for name in ("payments", "failures", "tiny")),
            F.max("largest").alias("largest"),
            F.expr("count_if(failures > 0) AS failed_systems"),
        )
    )
    return (
        order_stats.join(orders, "id")
        .groupBy(F.col("user_id").alias("id"))
        .agg(
            F.expr("sum(payments) AS payments"),
            F.expr("sum(failures) AS failures"),
            F.expr("greatest(max(2 * failures - payments), 0) AS worst_order_excess"),
            F.expr(
                "sum(failed_systems) / (count_if(failures > 0) + 1) failed_systems_per_order"
            ),
            F.expr("sum(tiny) AS tiny_failures"),
            F.expr("max(largest) AS largest_amount"),
        )
    )
