"""Seed, snapshot, update and delete from the operational tables."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lapsewatch.operators import integrity, outcomes
from lapsewatch.operators.integrity import BillingTables
from lapsewatch.operators.synthetic import generate_subscribers
from lapsewatch.operators.worker_logs import logged_verdicts
from lapsewatch.session import run_concurrently
from lapsewatch.sources.readers import has_table, read_table, scan_table
from lapsewatch.sources.scratch import materialize, stage
from lapsewatch.sources.stores import empty_table
from lapsewatch.sources.tables import (
    ACCOUNTS,
    MONEY_TOTAL,
    OPERATIONAL_TABLES,
    ORDERS,
    PAYMENTS,
    SUBSCRIBERS,
    Table,
)
from lapsewatch.sources.warehouse import Warehouse


class IntegrityError(ValueError):
    """Raised when data fails an integrity check. The data is not published."""


def seed_subscribers(
    warehouse: Warehouse, target_count: int, as_of: int, seed: int = 42
) -> DataFrame:
    """Create or extend the subscriber table with synthetic data, up to ``target_count`` rows."""
    spark = warehouse.spark
    existing_df = empty_table(spark, SUBSCRIBERS.schema)
    count = 0
    max_id = 0
    if has_table(spark, warehouse.root, SUBSCRIBERS):
        existing_df = read_table(spark, warehouse.root, SUBSCRIBERS)
        count, max_id = existing_df.selectExpr(
            "count(*)", "coalesce(max(id), 0)"
        ).first()
        if count >= target_count:
            return existing_df
    new_df = generate_subscribers(
        spark, max_id + target_count - count, as_of, seed, first_id=max_id + 1
    )
    combined_df = existing_df.unionByName(materialize(new_df))
    require_valid(combined_df, SUBSCRIBERS)
    return warehouse.table(SUBSCRIBERS).write(combined_df)


def require_valid(df: DataFrame, table: Table) -> None:
    """Raise :class:`IntegrityError` if ``df`` violates a column or unique constraint."""
    column_violations_df = integrity.column_violations(df, table, key="id").select(
        "column_name", "rule"
    )
    duplicates_df = integrity.duplicate_keys(df, table.unique_columns)
    violations_df = column_violations_df.unionByName(
        duplicates_df.selectExpr("column_name", "'unique' AS rule")
    )
    if violation := violations_df.first():
        raise IntegrityError(
            f"{table.name}.{violation.column_name} breaks the rule {violation.rule}"
        )


def snapshot_tables(
    source: Callable[[Table], str],
    warehouse: Warehouse,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Snapshot the four operational tables and return the control totals of each snapshot.

    ``source`` returns each table's path or database table name. Source totals are observed
    during the read, and a snapshot is published only if its totals match them.
    """

    def snapshot_table(table: Table) -> DataFrame:
        source_df = scan_table(
            warehouse.spark, source(table), table, source_format, **(options or {})
        )
        totals = _control_totals(table)
        source_metrics = Observation()

        def verify_totals(snapshot_df: DataFrame) -> None:
            snapshot_totals = snapshot_df.agg(*totals).first().asDict()
            if snapshot_totals != source_metrics.get:
                raise IntegrityError(
                    f"{table.name}: read {source_metrics.get} but stored {snapshot_totals}"
                )

        snapshot_df = warehouse.table(table).write(
            source_df.observe(source_metrics, *totals), verify=verify_totals
        )
        return snapshot_df.agg(F.lit(table.name).alias("table_name"), *totals)

    totals_dfs = run_concurrently(
        warehouse.spark,
        *(partial(snapshot_table, table) for table in OPERATIONAL_TABLES),
    )
    return reduce(DataFrame.unionByName, totals_dfs)


def apply_verdicts(
    subscribers: DataFrame, email_verdicts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply each subscriber's latest verdict, then publish and return the updated table."""
    updated_df = outcomes.apply_verdicts(
        subscribers, outcomes.latest_verdicts(email_verdicts)
    )
    return warehouse.table(SUBSCRIBERS).write(updated_df)


def publish_verdicts(
    subscribers: DataFrame, verdicts: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply one ``verdict`` per ``id`` and publish, unless the table is already up to date."""
    table = warehouse.table(SUBSCRIBERS)
    changed_df = subscribers.join(verdicts, "id").filter(
        "NOT checked OR valid <> verdict"
    )
    if table.exists() and changed_df.isEmpty():
        return subscribers
    return table.write(outcomes.apply_verdicts(subscribers, verdicts))


def recover_logged_verdicts(
    subscribers: DataFrame, logs: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Backfill verdicts from the logs for the current addresses of unchecked subscribers.

    Returns the recovered verdicts as ``id, valid, checked_at``. Does not call the validator.
    """
    unchecked_df = subscribers.filter("NOT checked")
    recovered_df = stage(
        logged_verdicts(logs).join(unchecked_df, ["id", "email"], "left_semi")
    )
    publish_verdicts(subscribers, recovered_df.select("id", "verdict"), warehouse)
    return recovered_df.selectExpr("id", "verdict AS valid", "checked_at")


def cascade_delete(
    tables: BillingTables, requests: DataFrame, warehouse: Warehouse
) -> BillingTables:
    """Delete the requested rows and their child rows, then publish the billing tables.

    Rerunning completes an interrupted deletion.
    """
    return publish_billing(integrity.cascade_delete(tables, requests), warehouse)


def publish_billing(
    tables: BillingTables, warehouse: Warehouse, label: str = ""
) -> BillingTables:
    """Publish the three tables, skipping those that already have a version with this ``label``.

    Child tables are written before their parents, so an interrupted deletion leaves no orphan rows.
    """

    def publish(table: Table, df: DataFrame) -> DataFrame:
        target = warehouse.table(table)
        return (
            target.read()
            if label and target.has(label)
            else target.write(df, label=label)
        )

    payments = publish(PAYMENTS, tables.payments)
    orders = publish(ORDERS, tables.orders)
    return BillingTables(publish(ACCOUNTS, tables.accounts), orders, payments)


def _control_totals(table: Table) -> list[Column]:
    string_columns = [field.name for field in table.fields if field.type == "string"]
    null_values = " + ".join(f"count_if({name} IS NULL)" for name in table.columns)
    text_length = (
        " + ".join(f"coalesce(sum(length({name})), 0)" for name in string_columns)
        or "0L"
    )
    amount = "sum(amount)" if "amount" in table.columns else "NULL"
    agg_exprs = (
        "count(*) AS row_count",
        "min(id) AS min_id",
        "max(id) AS max_id",
        f"{null_values} AS null_values",
        f"{text_length} AS text_length",
        f"CAST({amount} AS {MONEY_TOTAL}) AS amount_total",
    )
    return [F.expr(expr) for expr in agg_exprs]
