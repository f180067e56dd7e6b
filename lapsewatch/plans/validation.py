"""Validate email addresses, caching verdicts to avoid repeated paid calls.

Spark re-evaluates a plan for every action, so validator responses are written straight to the
warehouse's verdict store and all downstream steps read them from there.
"""

import uuid
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.outside_calls import call_service
from lapsewatch.services import Service
from lapsewatch.sources.buckets import collect_buckets, in_buckets
from lapsewatch.sources.scratch import stage_with_metrics
from lapsewatch.sources.warehouse import Warehouse


def read_stored_verdicts(
    warehouse: Warehouse, predicate: Column | None = None
) -> DataFrame:
    """Return the latest non-null stored verdict for each address as ``email, verdict``."""
    verdicts = warehouse.verdicts.read(predicate).filter(F.isnotnull("verdict"))
    return verdicts.groupBy("email").agg(
        F.max_by("verdict", "answered_at").alias("verdict")
    )


def get_or_fetch_verdicts(
    candidates: DataFrame, validator: Service, warehouse: Warehouse
) -> DataFrame:
    """Return the candidates' ``email, verdict``, calling the validator once per uncached address.

    Addresses are matched exactly. Those with no response are omitted and retried on the next
    call. Only the store buckets that the candidates fall into are read.
    """
    distinct_df = candidates.select("email").distinct()
    addresses, (count, buckets) = stage_with_metrics(
        distinct_df, F.count("*"), collect_buckets("email")
    )
    if not warehouse.verdicts.exists():
        return _fetch_verdicts(addresses, count, validator, warehouse)
    joined_df = addresses.join(
        read_stored_verdicts(warehouse, in_buckets(buckets)), "email", "left"
    )
    joined_df, (count,) = stage_with_metrics(joined_df, F.count_if(F.isnull("verdict")))
    cache_misses_df = joined_df.filter(F.isnull("verdict")).select("email")
    return joined_df.dropna().union(
        _fetch_verdicts(cache_misses_df, count, validator, warehouse)
    )


def validate_emails(
    candidates: DataFrame, validator: Service, warehouse: Warehouse
) -> DataFrame:
    """Add ``verdict`` to rows with distinct addresses; null if the validator did not respond."""
    verdicts = get_or_fetch_verdicts(candidates, validator, warehouse)
    return candidates.join(verdicts, "email", "left").select(
        *candidates.columns, "verdict"
    )


def _fetch_verdicts(
    addresses: DataFrame, count: int, validator: Service, warehouse: Warehouse
) -> DataFrame:
    purchase_id = F.lit(uuid.uuid4().hex)

    def read_fetched_verdicts() -> DataFrame:
        return warehouse.verdicts.read(F.col("purchase_id") == purchase_id).select(
            "email", "verdict"
        )

    def write_batch(batch_df: DataFrame) -> DataFrame:
        with_metadata_df = batch_df.withColumns(
            {"answered_at": F.current_timestamp(), "purchase_id": purchase_id}
        )
        warehouse.verdicts.append(
            with_metadata_df.withColumnRenamed("accepted", "verdict")
        )
        return read_fetched_verdicts()

    call_service(
        addresses, count, ["email"], validator, itemgetter("email"), write_batch
    )
    return read_fetched_verdicts().dropna()
