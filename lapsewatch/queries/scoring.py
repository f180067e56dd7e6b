"""Batch scoring with the models saved by :mod:`lapsewatch.queries.predictions`.

``models`` is the output directory of the training job.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models import address_validity, payment_failure, renewal
from lapsewatch.operators.integrity import conform_rows
from lapsewatch.sources.readers import read_table, read_tables
from lapsewatch.sources.tables import (
    JOB_QUEUE,
    ORDERS,
    PAYMENT_IMPORTS,
    PAYMENTS,
    SUBSCRIBER_IMPORTS,
    SUBSCRIBERS,
)
from lapsewatch.sources.warehouse import Warehouse


def score_signups(spark: SparkSession, data_dir: str, *, models: str) -> DataFrame:
    """Predict the probability that each pending sign-up's email address is valid."""
    imports = read_table(spark, data_dir, SUBSCRIBER_IMPORTS).dropna(subset="email")
    signups = conform_rows(imports, SUBSCRIBERS, keep=["row_no"])
    model_dir = Warehouse(spark, models).model_folder("address_validity")
    return address_validity.score_addresses(signups, model_dir).select(
        "row_no", "email", "p_valid"
    )


def score_payment_imports(
    spark: SparkSession, data_dir: str, *, models: str
) -> DataFrame:
    """Predict the failure probability of each incoming payment without using its status."""
    orders, imports = read_tables(spark, data_dir, ORDERS, PAYMENT_IMPORTS)
    payments = conform_rows(imports, PAYMENTS, keep=["row_no"])
    model_dir = Warehouse(spark, models).model_folder("payment_failure")
    scored = payment_failure.score_payments(orders, payments, model_dir, key="row_no")
    return scored.select("row_no", "id", "p_failed")


def score_queued_jobs(spark: SparkSession, data_dir: str, *, models: str) -> DataFrame:
    """Predict the subscriber's renewal probability for each queued job."""
    jobs = read_table(spark, data_dir, JOB_QUEUE).distinct()
    return renewal.score_jobs(jobs, Warehouse(spark, models).model_folder("renewal"))
