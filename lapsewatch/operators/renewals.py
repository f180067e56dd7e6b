"""Reconstruct subscriber history from the row snapshots in queued jobs.

A *term* is one subscription period, identified by its subscriber and expiry.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.statuses import was_sent
from lapsewatch.operators.jobs import usable_jobs
from lapsewatch.operators.skew import HotKeys, find_hot_keys, salted_join


def subscriber_history(jobs: DataFrame) -> DataFrame:
    """Return one row per subscriber version (SCD Type 2), with its validity range in run times.

    Jobs are first deduplicated to the latest per subscriber and run, so a window partition has
    at most one row per run, even for the most frequently queued subscriber.
    """
    state = F.struct("email", "validts", "checked", "valid")
    snapshots = (
        usable_jobs(jobs)
        .groupBy("id", "as_of")
        .agg(F.max_by(state, "job_no").alias("state"))
    )
    window = Window.partitionBy("id").orderBy("as_of")
    snapshots = snapshots.withColumn("previous", F.lag("state").over(window))
    return snapshots.filter("state IS DISTINCT FROM previous").select(
        "id",
        F.col("as_of").alias("seen_from"),
        F.lead("as_of").over(window).alias("seen_until"),
        "state.*",
    )


def with_renewed(
    terms: DataFrame, subscribers: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add a ``renewed`` flag, true if the subscriber's current expiry is later than the term's."""
    current_expiries = subscribers.select(
        "id", F.col("validts").alias("stored_validts")
    )
    joined = salted_join(
        terms, current_expiries, "id", "left", spread_by="validts", hot=hot_keys
    )
    return joined.selectExpr(
        *terms.columns, "(stored_validts > validts) IS TRUE AS renewed"
    )


def renewal_after_reminder(
    jobs: DataFrame, receipts: DataFrame, subscribers: DataFrame, as_of: int
) -> DataFrame:
    """Compute renewal rates of terms ended by ``as_of``, by number of runs that sent a reminder."""
    expired_term_jobs = usable_jobs(jobs).filter(F.col("validts") <= as_of)
    deliveries = (
        receipts.filter(was_sent())
        .select(
            "as_of", F.col("subscriber_id").alias("id"), F.lit(True).alias("delivered")
        )
        .distinct()
    )
    terms = (
        expired_term_jobs.select("id", "validts", "as_of")
        .distinct()
        .join(deliveries, ["id", "as_of"], "left")
        .groupBy("id", "validts")
        .agg(F.count("delivered").cast("int").alias("reminders"))
    )
    return (
        with_renewed(terms, subscribers, find_hot_keys(jobs, "id", derive=usable_jobs))
        .groupBy("reminders")
        .agg(F.count("*").alias("terms"), F.count_if("renewed").alias("renewed"))
        .withColumn("renewal_rate", F.col("renewed") / F.col("terms"))
    )
