"""Audience selection for reminder runs. ``as_of`` is the run timestamp in epoch seconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.expiry import LEAD_DAYS, is_active, is_due, matching_lead
from lapsewatch.operators.sequences import add_row_numbers_and_count, add_row_numbers

_MAX_ROWS_IN_ONE_SORT = 10_000


def active_subscribers(subscribers: DataFrame, as_of: int) -> DataFrame:
    """Return subscribers whose subscription is active at ``as_of``."""
    return subscribers.filter(is_active(F.col("validts"), as_of))


def due_subscribers(
    subscribers: DataFrame, as_of: int, lead_days: Sequence[int] = LEAD_DAYS
) -> DataFrame:
    """Return subscribers due for a reminder, with the matching ``lead_days``.

    Filters on expiry only. Email eligibility is checked downstream.
    """
    validts = F.col("validts")
    due_df = subscribers.filter(is_due(validts, as_of, lead_days))
    return due_df.withColumn("lead_days", matching_lead(validts, as_of, lead_days))


def count_ready(
    subscribers: DataFrame, as_of: int, lead_days: Sequence[int] = LEAD_DAYS
) -> DataFrame:
    """Return a single-row count of due subscribers marked ``valid``, regardless of ``checked``."""
    due_df = subscribers.filter(is_due(F.col("validts"), as_of, lead_days))
    return due_df.filter("valid").agg(F.count("*").alias("ready"))


def count_valid_due_subscribers(jobs: DataFrame) -> DataFrame:
    """Return the ``id`` and ``email`` of rows with no stored validation result.

    Unchecked rows require validation even if ``confirmed`` or ``valid`` is set.
    """
    return jobs.filter(~F.col("checked")).select("id", "email")


def paginate(
    df: DataFrame, limit: int, offset: int = 0, order_by: str = "id"
) -> DataFrame:
    """Return a page of ``df`` ordered by a unique numeric column. Pages have no overlaps or gaps.

    Spark applies an offset in a single task, so deep pages filter on row numbers instead.
    """
    if offset + limit <= _MAX_ROWS_IN_ONE_SORT:
        return df.orderBy(order_by).offset(offset).limit(limit)
    page_filter = F.col("_place").between(offset + 1, offset + limit)
    return (
        add_row_numbers(df, order_by, "_place")
        .filter(page_filter)
        .drop("_place")
        .orderBy(order_by)
    )


def assign_batches(
    df: DataFrame, target_batches: int = 150, max_size: int = 2000
) -> DataFrame:
    """Add a 1-based ``batch_no``, assigning rows to fixed-size batches in id order.

    The batch size is derived from ``target_batches`` and capped at ``max_size``. If the cap
    applies, extra batches are created so that every row is assigned.
    """
    if target_batches < 1 or max_size < 1:
        raise ValueError("target_batches and max_size must be at least 1")
    numbered_df, row_count = add_row_numbers_and_count(df, "id", "batch_no", start=0)
    batch_size = min(row_count // target_batches + 1, max_size)
    return numbered_df.withColumn("batch_no", F.expr(f"batch_no DIV {batch_size} + 1"))
