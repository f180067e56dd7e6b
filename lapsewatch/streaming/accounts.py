"""Incrementally maintain the list of reliable accounts as payments arrive."""

from pyspark.sql import DataFrame

from lapsewatch.operators.reliability import (
    is_reliable,
    order_stats,
    payment_counts,
    payments_per_order,
)
from lapsewatch.session import run_concurrently
from lapsewatch.sources.buckets import collect_buckets, in_buckets
from lapsewatch.sources.scratch import stage_with_metrics
from lapsewatch.sources.stores import UpsertTable, VersionedTable
from lapsewatch.sources.warehouse import Warehouse
from lapsewatch.streaming.runner import process_available_batches

_ACCOUNT_STATUS_SCHEMA = (
    "id bigint, username string, paid_orders bigint, unpaid_orders bigint, "
    "total_payments bigint, failed_payments bigint, reliable boolean"
)


def stream_reliable_accounts(
    accounts_df: DataFrame,
    orders_df: DataFrame,
    payment_stream: DataFrame,
    warehouse: Warehouse,
    fingerprint: str = "",
) -> DataFrame:
    """Upsert the status of the accounts affected by each batch, and return all reliable accounts.

    Accounts and orders are loaded into bucketed tables once, on the first run. Each batch is
    aggregated per order and reads only the buckets for those orders and their accounts.
    ``fingerprint`` identifies the versions of the three input tables; a new value triggers a full
    rebuild.
    """
    spark = warehouse.spark
    stream_dir = warehouse.stream_folder(f"reliable_accounts_{fingerprint}")
    order_lookup = VersionedTable(
        spark, f"{stream_dir}/owners", "id bigint, user_id bigint", bucket_by="id"
    )
    status_table = UpsertTable(
        spark, f"{stream_dir}/standings", _ACCOUNT_STATUS_SCHEMA, ["id"], bucket_by="id"
    )

    def upsert_account_status(payments_df: DataFrame, batch_id: int) -> None:
        per_order_df = payments_per_order(payments_df)
        per_order_df, (buckets,) = stage_with_metrics(
            per_order_df, collect_buckets("id"), spark=spark
        )
        enriched_df = per_order_df.join(order_lookup.read(in_buckets(buckets)), "id")
        deltas_df = (
            enriched_df.groupBy("user_id")
            .agg(*payment_counts())
            .toDF("id", "total", "failed")
        )
        deltas_df, (buckets,) = stage_with_metrics(deltas_df, collect_buckets("id"))
        affected_df = status_table.read(in_buckets(buckets), before=batch_id).join(
            deltas_df, "id"
        )
        updated_df = affected_df.withColumns(
            {
                "total_payments": affected_df.total_payments + affected_df.total,
                "failed_payments": affected_df.failed_payments + affected_df.failed,
            }
        )
        status_table.upsert(updated_df.withColumn("reliable", is_reliable()), batch_id)

    initial_df = accounts_df.join(
        order_stats(orders_df).withColumnRenamed("user_id", "id"), "id"
    ).selectExpr(
        "*", "0 AS total_payments", "0 AS failed_payments", "false AS reliable"
    )
    run_concurrently(
        spark,
        lambda: order_lookup.write_once(orders_df),
        lambda: status_table.start_from(initial_df),
    )
    process_available_batches(
        payment_stream.select("order_id", "status"),
        stream_dir,
        upsert_account_status,
        output_mode="append",
    )
    reliable_df = status_table.read().filter("reliable")
    return reliable_df.select("id", "username", "total_payments", "failed_payments")
