"""Predict payment failure from payment attributes and the order and customer payment history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.statuses import payment_succeeded
from lapsewatch.models import classifier
from lapsewatch.operators.skew import find_hot_keys, salted_join
from lapsewatch.session import run_concurrently
from lapsewatch.sources.scratch import stage
from lapsewatch.sources.stores import new_version

# Order and customer history is encoded as smoothed log odds, rounded to the nearest 0.25 to
# reduce the number of distinct training examples.
_FEATURES = {
    "system": "trim(lower(pay_system))",
    "size": "CAST(floor(log(4, 1 + abs(amount))) AS STRING)",
    "pays_in_full": "amount = price",
    "customer_odds": "rint(4 * ln((user_failures + 0.75D) / (user_successes + 3.75D))) / 4",
    "order_odds": "rint(4 * ln((order_failures + 0.5D) / (order_successes + 2.5D))) / 4",
    "order_failed": "log1p(least(order_failures, 10))",
    "already_covered": "order_received + amount > price AND order_successes < 20",
}


def train_payment_failure(
    orders: DataFrame,
    payments: DataFrame,
    model_dir: str,
    hash_buckets: int = classifier.HASH_BUCKETS,
) -> DataFrame:
    """Train on 80% of the payments, save the model, and score the 20% holdout set.

    Order and customer histories are aggregated from the training set and saved with the model.
    History features are leave-one-out, so a training row's own label does not leak into them.
    """
    spark = payments.sparkSession
    labelled_df = payments.withColumns(
        {
            "failed": ~payment_succeeded(),
            "held_out": F.expr(classifier.HOLDOUT_CONDITION),
        }
    )
    labelled_df = labelled_df.withColumn(
        "counted_as_failed", F.expr("IF(held_out, NULL, failed)")
    )
    with new_version(spark, model_dir) as version_dir:
        _write_histories(orders, labelled_df.filter("NOT held_out"), version_dir)
        features_df = _with_features(labelled_df, orders, version_dir, key="id")
        examples = stage(features_df.select("id", "failed", "held_out", *_FEATURES))
        train_df = examples.filter("NOT held_out")
        model = classifier.fit(
            train_df, list(_FEATURES), "failed", version_dir, hash_buckets
        )
        test_df = classifier.predict(model, examples.filter("held_out"), "p_failed")
        classifier.report_loss(test_df, "failed", "p_failed", version_dir)
    return test_df.select("id", "failed", "p_failed")


def score_payments(
    orders: DataFrame, payments: DataFrame, model_dir: str, key: str = "id"
) -> DataFrame:
    """Add ``p_failed`` to new payments using the latest model. ``key`` is their unique key."""
    version_dir = classifier.latest_version(payments.sparkSession, model_dir)
    unlabelled_df = payments.withColumn(
        "counted_as_failed", F.lit(None).cast("boolean")
    )
    features_df = _with_features(unlabelled_df, orders, version_dir, key)
    scored_df = classifier.predict(
        classifier.load(version_dir), features_df, "p_failed"
    )
    return scored_df.select(*payments.columns, "p_failed")


def _write_histories(orders: DataFrame, train_df: DataFrame, version_dir: str) -> None:
    train_df.groupBy("order_id").agg(
        F.expr("count_if(failed) AS order_failures"),
        F.expr("count_if(NOT failed) AS order_successes"),
        F.expr("sum(IF(failed, 0, amount)) AS order_received"),
    ).write.parquet(f"{version_dir}/order_history")
    _orders_with_history(orders, version_dir).groupBy("user_id").agg(
        F.sum("order_failures").alias("user_failures"),
        F.sum("order_successes").alias("user_successes"),
    ).write.parquet(f"{version_dir}/user_history")


def _orders_with_history(orders: DataFrame, version_dir: str) -> DataFrame:
    order_history = orders.sparkSession.read.parquet(f"{version_dir}/order_history")
    order_details = orders.selectExpr("id AS order_id", "user_id", "amount AS price")
    return order_details.join(order_history, "order_id", "left")


def _with_features(
    payments: DataFrame, orders: DataFrame, version_dir: str, key: str
) -> DataFrame:
    spark = payments.sparkSession
    hot_users, hot_orders = run_concurrently(
        spark,
        lambda: find_hot_keys(orders, "user_id"),
        lambda: find_hot_keys(payments, "order_id"),
    )
    user_history = spark.read.parquet(f"{version_dir}/user_history")
    history = _orders_with_history(orders, version_dir)
    history = salted_join(
        history, user_history, "user_id", "left", spread_by="order_id", hot=hot_users
    )
    joined_df = salted_join(
        payments, history, "order_id", "left", spread_by=key, hot=hot_orders
    )
    row_contributions = {
        "order_failures": "IF(counted_as_failed, 1, 0)",
        "user_failures": "IF(counted_as_failed, 1, 0)",
        "order_successes": "IF(NOT counted_as_failed, 1, 0)",
        "user_successes": "IF(NOT counted_as_failed, 1, 0)",
        "order_received": "IF(NOT counted_as_failed, amount, 0)",
    }
    leave_one_out = {
        name: F.expr(f"coalesce({name} - {expr}, 0)")
        for name, expr in row_contributions.items()
    }
    features = {name: F.expr(expr) for name, expr in _FEATURES.items()}
    return joined_df.withColumns(leave_one_out).withColumns(features)
