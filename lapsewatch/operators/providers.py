"""Audit the mail provider and email validator using their receipts and verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.expiry import utc_date
from lapsewatch.functions.log_lines import run_day
from lapsewatch.functions.statuses import was_sent


def delivery_outages(
    receipts: DataFrame,
    window_seconds: int = 600,
    min_failure_rate: float = 0.8,
    min_conclusive_attempts: int = 10,
) -> DataFrame:
    """Find the periods in each run when nearly all of the mail provider's attempts failed.

    An outage is a sequence of adjacent windows, each with a failure rate of at least
    ``min_failure_rate``. Its bounds are epoch seconds. All outages are returned, but those with
    fewer than ``min_conclusive_attempts`` attempts may be noise and are marked not ``conclusive``.
    """
    epoch_seconds = F.unix_seconds("attempted_at")
    window_start = epoch_seconds - F.pmod(epoch_seconds, F.lit(window_seconds))
    failing_windows = (
        receipts.select(
            "receipt_no", "as_of", window_start.alias("start"), was_sent().alias("sent")
        )
        .distinct()
        .groupBy("as_of", "start")
        .agg(F.count("*").alias("attempts"), F.count_if(~F.col("sent")).alias("failed"))
        .filter(F.col("failed") / F.col("attempts") >= min_failure_rate)
    )
    outage_window = F.session_window(
        F.timestamp_seconds("start"), f"{window_seconds} seconds"
    )
    return (
        failing_windows.groupBy("as_of", outage_window)
        .agg(
            F.min("start").alias("started_at"),
            (F.max("start") + window_seconds).alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("failed").alias("failed"),
        )
        .drop("session_window")
        .withColumn("conclusive", F.col("attempts") >= min_conclusive_attempts)
    )


def unconfirmed_sends(logged_jobs: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find subscribers logged as mailed who have no 'sent' receipt for that run day.

    Includes jobs that crashed after mailing. The ``reason`` is 'refused' if the provider responded
    to any attempt, 'no_answer' if it responded to none, and 'no_receipt' if it recorded none.
    """
    logged_sends = logged_jobs.filter("mailed").select(run_day(), "id").distinct()
    day = utc_date(F.col("as_of")).alias("run_day")
    delivery_status = receipts.groupBy(day, F.col("subscriber_id").alias("id")).agg(
        F.bool_or(was_sent()).alias("sent"),
        F.bool_or(F.isnotnull("status")).alias("answered"),
    )
    reason_sql = """
        CASE WHEN answered THEN 'refused' WHEN NOT answered THEN 'no_answer' ELSE 'no_receipt' END
    """
    unconfirmed = logged_sends.join(delivery_status, ["run_day", "id"], "left").filter(
        "sent IS NOT TRUE"
    )
    return unconfirmed.select("run_day", "id", F.expr(reason_sql).alias("reason"))


def verdict_conflicts(email_verdicts: DataFrame) -> DataFrame:
    """Return subscribers the validator both accepted and rejected, with their latest verdict."""
    return (
        email_verdicts.filter(F.isnotnull("verdict"))
        .distinct()
        .groupBy(F.col("subscriber_id").alias("id"))
        .agg(
            F.count_if("verdict").alias("accepted"),
            F.count_if(~F.col("verdict")).alias("rejected"),
            F.max_by("verdict", F.struct("answered_at", "verdict_no")).alias("newest"),
        )
        .filter("accepted > 0 AND rejected > 0")
    )
