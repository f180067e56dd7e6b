"""Apply daily changes to the billing tables as one resumable step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators import inserts
from lapsewatch.operators.integrity import BillingTables, cascade_delete, conform_rows
from lapsewatch.operators.reliability import diff_account_lists, reliable_accounts
from lapsewatch.plans.maintenance import publish_billing
from lapsewatch.sources.tables import (
    ORDER_IMPORTS,
    ORDERS,
    PAYMENT_IMPORTS,
    PAYMENTS,
    Table,
)
from lapsewatch.sources.warehouse import Warehouse


def refresh_reliable_accounts(
    tables: BillingTables,
    order_imports: DataFrame,
    payment_imports: DataFrame,
    delete_requests: DataFrame,
    warehouse: Warehouse,
    load_id: str,
) -> DataFrame:
    """Insert orders, upsert payments and apply deletes, then return the diff of reliable accounts.

    Each table is written once, with all three steps applied. The previous account list and the
    rejected rows are stored under ``load_id`` before any table changes, and no table depends on one
    written before it. Restarting with the same id therefore gives the same result as an
    uninterrupted run.
    """
    snapshots = warehouse.reliable_lists
    before = snapshots.write_once(
        reliable_accounts(*tables), load_id=load_id, moment="before"
    )

    def quarantine_and_filter(
        feed: Table, imports: DataFrame, rejected: DataFrame
    ) -> DataFrame:
        rejected = rejected.withColumn("load_id", F.lit(load_id))
        quarantined = warehouse.quarantine(feed).write_once(rejected, load_id=load_id)
        return imports.join(quarantined, "row_no", "left_anti")

    accounts, orders, payments = tables
    rejected = inserts.reject_invalid_child_rows(
        order_imports, ORDERS, orders, accounts, "user_id"
    )
    orders = orders.union(
        conform_rows(
            quarantine_and_filter(ORDER_IMPORTS, order_imports, rejected), ORDERS
        )
    )
    rejected = inserts.reject_invalid_updates(
        payment_imports, PAYMENTS, orders, "order_id"
    )
    updates = quarantine_and_filter(PAYMENT_IMPORTS, payment_imports, rejected)
    merged = BillingTables(
        accounts, orders, inserts.upsert_rows(payments, updates, PAYMENTS)
    )

    published = publish_billing(
        cascade_delete(merged, delete_requests), warehouse, f"day-{load_id}"
    )
    after = snapshots.write_once(
        reliable_accounts(*published), load_id=load_id, moment="after"
    )
    return diff_account_lists(before, after, published.accounts)
