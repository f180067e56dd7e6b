"""Train models and return their predictions for the tables in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models import (
    address_validity,
    outliers,
    payment_failure,
    renewal,
    segments,
)
from lapsewatch.models.classifier import HASH_BUCKETS
from lapsewatch.queries import DRY_RUN_AS_OF
from lapsewatch.queries.billing import account_profiles
from lapsewatch.sources.readers import read_table, read_tables
from lapsewatch.sources.tables import ACCOUNTS, JOB_QUEUE, ORDERS, PAYMENTS, SUBSCRIBERS
from lapsewatch.sources.warehouse import Warehouse


def predict_address_validity(
    spark: SparkSession,
    data_dir: str,
    *,
    hash_buckets: int = HASH_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability each address is valid, to focus validation spend on uncertain ones."""
    model_dir = Warehouse(spark, output).model_folder("address_validity")
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    return address_validity.train_address_validity(subscribers, model_dir, hash_buckets)


def predict_payment_failure(
    spark: SparkSession,
    data_dir: str,
    *,
    hash_buckets: int = HASH_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Train a payment failure classifier and score the holdout set."""
    model_dir = Warehouse(spark, output).model_folder("payment_failure")
    orders, payments = read_tables(spark, data_dir, ORDERS, PAYMENTS, output=output)
    return payment_failure.train_payment_failure(
        orders, payments, model_dir, hash_buckets
    )


def predict_renewal(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: int = DRY_RUN_AS_OF,
    hash_buckets: int = HASH_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Predict the renewal probability of each reminded subscriber."""
    model_dir = Warehouse(spark, output).model_folder("renewal")
    jobs, subscribers = read_tables(
        spark, data_dir, JOB_QUEUE, SUBSCRIBERS, output=output
    )
    return renewal.train_renewal(jobs, subscribers, as_of, model_dir, hash_buckets)


def segment_accounts(
    spark: SparkSession, data_dir: str, *, count: int = 4
) -> DataFrame:
    """Cluster accounts with payments into behavioural segments."""
    return segments.segment_accounts(account_profiles(spark, data_dir), count)


def unusual_payment_behaviour(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5
) -> DataFrame:
    """Flag accounts with outlier payment patterns, such as possible card testing."""
    tables = read_tables(spark, data_dir, ACCOUNTS, ORDERS, PAYMENTS)
    return outliers.detect_payment_outliers(*tables, threshold)
