"""Loads, updates and data quality checks for the operational tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import integrity, signups
from lapsewatch.plans import billing_day, loads, maintenance
from lapsewatch.queries import DRY_RUN_AS_OF
from lapsewatch.sources.log_files import read_worker_logs
from lapsewatch.sources.readers import (
    fingerprint_tables,
    resolve_table_path,
    read_table,
    read_tables,
)
from lapsewatch.sources.tables import (
    ACCOUNTS,
    DELETE_REQUESTS,
    EMAIL_VERDICTS,
    ORDER_IMPORTS,
    ORDERS,
    PAYMENT_IMPORTS,
    PAYMENTS,
    SUBSCRIBER_IMPORTS,
    SUBSCRIBERS,
    Table,
)
from lapsewatch.sources.warehouse import Warehouse

_MIN_SEED_ROWS = 10_000
_TARGETS = {
    SUBSCRIBER_IMPORTS: SUBSCRIBERS,
    ORDER_IMPORTS: ORDERS,
    PAYMENT_IMPORTS: PAYMENTS,
}
_BILLING = (ACCOUNTS, ORDERS, PAYMENTS)


def seed_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: int | None = None,
    as_of: int = DRY_RUN_AS_OF,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Seed the subscriber table with synthetic rows.

    ``rows`` defaults to the subscriber count in the data directory, with a minimum of 10,000.
    Existing subscribers in the output directory are retained and count towards that total.
    """
    if rows is None:
        rows = max(read_table(spark, data_dir, SUBSCRIBERS).count(), _MIN_SEED_ROWS)
    return maintenance.seed_subscribers(Warehouse(spark, output), rows, as_of, seed)


def snapshot_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Snapshot the four operational tables, with control totals to verify completeness.

    Parquet tables are read at their current version, and other file formats from
    ``<table>.<format>`` in the data directory. For ``jdbc``, ``data_dir`` is the database schema
    name and ``options`` holds the connection settings.
    """

    def resolve_source(table: Table) -> str:
        if source_format == "parquet":
            return resolve_table_path(spark, data_dir, table)
        if source_format == "jdbc":
            return f"{data_dir}.{table.name}"
        return f"{data_dir}/{table.name}.{source_format}"

    return maintenance.snapshot_tables(
        resolve_source, Warehouse(spark, output), source_format, options
    )


def load_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    ignore_accents: bool = False,
    load_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Insert pending sign-ups into the subscriber table and quarantine rejected rows."""
    tables = read_tables(
        spark, data_dir, SUBSCRIBERS, SUBSCRIBER_IMPORTS, output=output
    )
    return loads.load_subscribers(
        *tables, Warehouse(spark, output), load_id, ignore_accents
    )


def register_signups(
    spark: SparkSession,
    data_dir: str,
    *,
    load_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Insert sign-ups in arrival order and return the new id or conflicting subscriber for each.

    Usernames and emails are compared ignoring case and accents. ``load_id`` defaults to a
    fingerprint of the feed's files, so reruns are idempotent and return the same results.
    """
    tables = read_tables(
        spark, data_dir, SUBSCRIBERS, SUBSCRIBER_IMPORTS, output=output
    )
    load_id = load_id or fingerprint_tables(spark, data_dir, [SUBSCRIBER_IMPORTS])
    return loads.register_signups(*tables, Warehouse(spark, output), load_id)


def load_orders_and_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    load_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Insert incoming orders and payments and return the load outcome for each row."""
    tables = read_tables(
        spark, data_dir, *_BILLING, ORDER_IMPORTS, PAYMENT_IMPORTS, output=output
    )
    return loads.load_orders_and_payments(*tables, Warehouse(spark, output), load_id)


def upsert_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    load_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the payment feed, updating existing payments and inserting new ones."""
    tables = read_tables(spark, data_dir, PAYMENTS, PAYMENT_IMPORTS, output=output)
    return loads.upsert_payments(*tables, Warehouse(spark, output), load_id)


def apply_verdicts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write verdicts back to the subscriber table to avoid paying for repeat validation."""
    tables = read_tables(spark, data_dir, SUBSCRIBERS, EMAIL_VERDICTS, output=output)
    return maintenance.apply_verdicts(*tables, Warehouse(spark, output))


def recover_logged_verdicts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Use worker logs to backfill verdicts that were paid for but never stored."""
    subscribers = read_table(spark, data_dir, SUBSCRIBERS, output)
    logs = read_worker_logs(spark, data_dir)
    return maintenance.recover_logged_verdicts(
        subscribers, logs, Warehouse(spark, output)
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cascade-delete the requested accounts and orders and return the remaining ids per table."""
    *tables, requests = read_tables(
        spark, data_dir, *_BILLING, DELETE_REQUESTS, output=output
    )
    billing = integrity.BillingTables(*tables)
    remaining = maintenance.cascade_delete(billing, requests, Warehouse(spark, output))
    return _union_with_table_name(
        {table: df.select("id") for table, df in zip(_BILLING, remaining)}
    )


def refresh_reliable_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    load_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply a day's orders, payments and deletions and report changes to the reliable accounts.

    ``load_id`` defaults to a fingerprint of the three feeds' files, so restarting an interrupted
    job resumes it.
    """
    feeds = (ORDER_IMPORTS, PAYMENT_IMPORTS, DELETE_REQUESTS)
    tables = integrity.BillingTables(
        *read_tables(spark, data_dir, *_BILLING, output=output)
    )
    changes = read_tables(spark, data_dir, *feeds)
    warehouse = Warehouse(spark, output)
    load_id = load_id or fingerprint_tables(spark, data_dir, feeds)
    return billing_day.refresh_reliable_accounts(tables, *changes, warehouse, load_id)


def conform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast pending sign-ups to the subscriber schema and apply its column defaults."""
    imports = read_table(spark, data_dir, SUBSCRIBER_IMPORTS)
    return integrity.conform_rows(imports, SUBSCRIBERS, keep=["row_no"])


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and rule for each target constraint violation in the import feeds."""
    return _union_with_table_name(
        {
            feed: integrity.column_violations(read_table(spark, data_dir, feed), target)
            for feed, target in _TARGETS.items()
        }
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key values that would violate a unique constraint if all imports were loaded."""
    keys = {
        target: _read_unique_columns(spark, data_dir, feed)
        for feed, target in _TARGETS.items()
    }
    return _union_with_table_name(
        {table: integrity.duplicate_keys(df, df.columns) for table, df in keys.items()}
    )


def accent_insensitive_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usernames and emails that collide under an accent-insensitive collation."""
    keys = _read_unique_columns(spark, data_dir, SUBSCRIBER_IMPORTS)
    return integrity.accent_insensitive_duplicates(keys, keys.columns)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no matching account and payments with no matching order."""
    accounts, orders, payments = read_tables(spark, data_dir, *_BILLING)

    def find_orphans(
        child: DataFrame, parent: DataFrame, foreign_key: str
    ) -> DataFrame:
        orphans = integrity.orphan_rows(child, parent, foreign_key)
        return orphans.select("id", F.col(foreign_key).alias("missing_id"), "amount")

    return _union_with_table_name(
        {
            ORDERS: find_orphans(orders, accounts, "user_id"),
            PAYMENTS: find_orphans(payments, orders, "order_id"),
        }
    )


def insert_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which sign-ups would be accepted if inserted one at a time in arrival order."""
    tables = read_tables(spark, data_dir, SUBSCRIBERS, SUBSCRIBER_IMPORTS)
    return signups.insert_in_arrival_order(*tables)


def signup_conflict_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sign-ups linked by a shared username or email, so each cluster is resolved once."""
    return signups.conflict_clusters(read_table(spark, data_dir, SUBSCRIBER_IMPORTS))


def _read_unique_columns(spark: SparkSession, data_dir: str, feed: Table) -> DataFrame:
    """Union a feed with its target table, selecting the unique key columns present in the feed."""
    target = _TARGETS[feed]
    columns = [name for name in target.unique_columns if name in feed.columns]
    existing, incoming = read_tables(spark, data_dir, target, feed)
    return existing.select(*columns).unionByName(incoming.select(*columns))


def _union_with_table_name(results: Mapping[Table, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(t.name).alias("table_name"), "*") for t, df in results.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
